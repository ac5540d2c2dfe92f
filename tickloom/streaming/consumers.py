"""Streaming jobs that consume the tick topic: indicators, predictions and RSI alerts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.documents import to_json_document
from tickloom.functions.times import format_utc_timestamp
from tickloom.jobs.repair import repair_series
from tickloom.operators.blocks import BY_SYMBOL, split
from tickloom.operators.indicators import (
    DEFAULT_WINDOWS,
    Windows,
    validate_window_sizes,
)
from tickloom.operators.live import (
    LIVE_INDICATORS_SCHEMA,
    TAILS_SCHEMA,
    archive_tails,
    live_indicators,
    mark_late,
    series_tails,
)
from tickloom.operators.messages import (
    REJECTED_MESSAGES_SCHEMA,
    accepted_ticks,
    decode_messages,
    rejected_messages,
    topic_ticks,
    validate_messages,
)
from tickloom.operators.models import PriceModels
from tickloom.operators.predictions import (
    SEQUENCE_LENGTH,
    validate_sequence_length,
    predict_prices,
)
from tickloom.operators.signals import IN_EXTREME_ZONE, add_zones
from tickloom.operators.skew import top_k_per_group
from tickloom.operators.ticks import filter_valid_ticks
from tickloom.schemas import (
    INDICATOR_RECORD_FIELDS,
    PREDICTION_RECORD_FIELDS,
    TICK_FIELDS,
    TICKS,
)
from tickloom.session import cached, run_concurrently
from tickloom.sources.files import Folder, ensure_window_sizes_match
from tickloom.sources.http import Endpoint, post_all
from tickloom.streaming.job import TableJob
from tickloom.streaming.posts import Inbox

_WARM_START_MARKER = "warmed-up"
_DROPPED_COUNT_EXPRS = (
    "count(symbol) AS unsupported",
    "count_if(symbol IS NULL) AS without_symbol",
)


class _PostingJob(TableJob):
    """A job that posts its records as JSON to an HTTP endpoint or the results store's inbox."""

    sender: str
    record_fields: Sequence[str]
    store: Endpoint | Inbox | None

    def post(self, records: DataFrame, batch_id: int) -> None:
        """Post a micro-batch's records if a store is configured, and track HTTP response counts."""
        if self.store is None:
            return
        posts = self.share_out(records).withColumn(
            "body", to_json_document(*self.record_fields)
        )
        if isinstance(self.store, Inbox):
            self.store.deliver(posts, self.sender, batch_id)
        else:
            self.count(**post_all(posts.select("body"), self.store))


class IndicatorJob(_PostingJob):
    """Incrementally computes RSI, Bollinger Bands and MACD for each symbol on the topic.

    Each valid message produces one row in ``records``, which is also posted to ``store``. Invalid
    messages go to ``quarantine``, and ``unrepaired`` tracks late ticks. The lookback state in
    ``tails`` is committed last and marks a micro-batch as complete. Delivery is exactly-once for
    tables and an inbox, and at-least-once for an HTTP endpoint.
    """

    sender, record_fields = "indicator", INDICATOR_RECORD_FIELDS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        windows: Windows = DEFAULT_WINDOWS,
        store: Endpoint | Inbox | None = None,
    ):
        super().__init__(spark, folder)
        ensure_window_sizes_match(spark, folder, windows)
        self.windows, self.store = windows, store
        self.records = self.table(
            "records", LIVE_INDICATORS_SCHEMA, day_of="ts", in_series=True
        )
        self.quarantine = self.table("quarantine", REJECTED_MESSAGES_SCHEMA)
        self.unrepaired = self.table(
            "unrepaired", "symbol string, ts timestamp, seq bigint"
        )
        self.tails = self.table("tails", TAILS_SCHEMA)

    def warm_up(self, archive: DataFrame) -> None:
        """Initialize the lookback state from the archive, unless the job has already started."""
        if not (self.tails.exists or self.records.exists):
            Folder(self.spark, self.folder).create_text(_WARM_START_MARKER, "")
            self.tails.replace(archive_tails(filter_valid_ticks(archive), self.windows))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.tails.holds_batch(batch_id):
            return
        tails = self.tails.read()
        with cached(validate_messages(batch)) as validated:
            indicators = live_indicators(
                accepted_ticks(validated), tails, self.windows, self.small_batch
            )
            records = self.records.append(indicators, batch_id)
            new_tails = series_tails(records, self.windows, tails)
            *_, rejected_count, commit_tails = run_concurrently(
                self.spark,
                partial(self.post, records, batch_id),
                partial(self._set_aside, records, validated, batch_id),
                partial(self.tails.prepare_replace, new_tails, batch_id),
            )
        self.count(quarantined=rejected_count)
        commit_tails()

    def repair(self, archive: DataFrame | None = None) -> None:
        """Recompute the series that have late ticks, and update their lookback state.

        Call this while the stream is stopped, with the ``archive`` used for the warm start, if any.
        An interrupted repair is completed by the next call.
        """
        if self.records.last_batch != self.tails.last_batch:
            raise RuntimeError(
                "the job stopped within a batch, and must finish that first"
            )
        late_ticks = self.unrepaired.read()
        if not late_ticks.isEmpty():
            repaired_tails = repair_series(
                self.records, late_ticks, self.windows, self._continued(archive)
            )
            unchanged_tails = self.tails.read().join(late_ticks, "symbol", "anti")
            self.tails.replace(repaired_tails.unionByName(unchanged_tails))
            self.unrepaired.replace(late_ticks.limit(0))

    def _continued(self, archive: DataFrame | None) -> DataFrame | None:
        if not Folder(self.spark, self.folder).matching(_WARM_START_MARKER):
            return None
        if archive is None:
            raise ValueError(
                "these series continue an archive, which is needed to repair them"
            )
        return archive

    def _set_aside(
        self, records: DataFrame, validated: DataFrame, batch_id: int
    ) -> int:
        """Record late ticks, quarantine invalid messages, and return the quarantined count.

        Small batches are checked first, which is cheaper than two empty writes. For large batches
        the check would add a full scan, whereas the writes can skip blocks with no matching rows.
        """
        has_late = has_rejected = True
        if self.small_batch:
            flags = records.select("late").unionByName(
                validated, allowMissingColumns=True
            )
            has_late, has_rejected = (
                flags.coalesce(1).selectExpr("any(late)", "count(reason) > 0").first()
            )
        if has_rejected or not self.quarantine.exists:
            self.quarantine.append(rejected_messages(validated), batch_id)
        if has_late:
            self.unrepaired.append(records.where("late").hint("rebalance"), batch_id)
        return self.quarantine.count_last_batch() if has_rejected else 0


class PredictionJob(_PostingJob):
    """Scores each tick on the topic with its symbol's model, and counts ticks with no model.

    Delivery is exactly-once for ``records`` and an inbox, and at-least-once for an HTTP endpoint.
    """

    sender, record_fields = "prediction", PREDICTION_RECORD_FIELDS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        models: PriceModels,
        store: Endpoint | Inbox | None = None,
        sequence_length: int = SEQUENCE_LENGTH,
    ):
        super().__init__(spark, folder)
        validate_sequence_length(sequence_length)
        self.models = models
        self.store = store
        self.sequence_length = sequence_length
        schema = f"{TICKS}, timestamp string, predicted_price double"
        self.records = self.table("records", schema, day_of="ts", in_series=True)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(decode_messages(batch).select(*TICK_FIELDS)) as ticks:
            dropped_counts = (
                self.models.unsupported(ticks)
                .selectExpr(*_DROPPED_COUNT_EXPRS)
                .first()
                .asDict()
            )
            scored = predict_prices(
                self.models.supported(ticks), self.models, self.sequence_length
            )
            predictions = scored.withColumn("timestamp", format_utc_timestamp("ts"))
            records = self.records.append(predictions, batch_id)
        self.count(**dropped_counts)
        self.post(records, batch_id)


class RsiAlerts(TableJob):
    """Appends a row to ``alerts`` whenever a symbol's live RSI enters an extreme zone."""

    def __init__(self, spark: SparkSession, folder: str, window: int = Windows.rsi):
        super().__init__(spark, folder)
        validate_window_sizes(window)
        ensure_window_sizes_match(spark, folder, window)
        self.window = window
        tick_schema = "seq bigint, symbol string, ts timestamp, close double"
        self.alerts = self.table("alerts", f"{tick_schema}, rsi double, zone string")
        self.tails = self.table("tails", tick_schema)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.tails.holds_batch(batch_id):
            return
        lookback = self.window + 2
        new_ticks = (
            topic_ticks(batch, ["close"])
            .drop("msg_time")
            .withColumn("new", F.lit(True))
        )
        with cached(
            new_ticks.unionByName(self.tails.read().withColumn("new", F.lit(False)))
        ) as ticks:
            flagged = mark_late(split(ticks, order=("new", "seq")))
            series = flagged.regroup(
                flagged.own_rows().where("NOT late"), BY_SYMBOL, lookback
            )
            with_zones = add_zones(series, self.window).own_rows()
            alerts = with_zones.where(f"new AND enters AND {IN_EXTREME_ZONE}")
            self.alerts.append(alerts.hint("rebalance"), batch_id)
            tails = top_k_per_group(
                series.own_rows(), BY_SYMBOL, [F.desc("new"), F.desc("seq")], lookback
            )
            self.tails.replace(tails, batch_id=batch_id)
