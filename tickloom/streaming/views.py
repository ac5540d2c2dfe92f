"""Materialized views maintained incrementally from the tick topic."""

from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickloom.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    time_bucket,
    seconds_between,
)
from tickloom.operators.blocks import split
from tickloom.operators.candles import (
    CANDLE_STATE_SCHEMA,
    ohlc_columns,
    merge_candle_states,
    aggregate_by_minute,
)
from tickloom.operators.market import summary_metrics
from tickloom.operators.messages import decode_messages, topic_ticks
from tickloom.operators.skew import lookup_join
from tickloom.schemas import QUOTE_FIELDS, TICKS, build_columns_ddl
from tickloom.session import cached, materialize, run_concurrently
from tickloom.streaming.job import StreamJob, TableJob

ALLOWED_LAG_SECONDS = 10 * MINUTE


def _is_within_allowed_lag(allowed_lag_seconds: float) -> Column:
    """Check lateness against broker time. Unlike a watermark, this is independent of batching."""
    return seconds_between("ts", "msg_time") <= allowed_lag_seconds


class LiveMetrics(StreamJob):
    """Overwrites ``metrics`` with each symbol's cumulative metrics on every micro-batch.

    This is a streaming aggregation. Ticks are combined map-side and the state is one row per
    symbol, so it uses only a few state partitions, regardless of the session's shuffle partitions.
    """

    interval_seconds = 60

    def __init__(self, spark: SparkSession, folder: str, state_partitions: int = 4):
        super().__init__(spark, folder)
        self.stream_settings["spark.sql.shuffle.partitions"] = state_partitions
        self.metrics = self.table(
            "metrics",
            "symbol string, ticks bigint, last_ts timestamp, price_change_pct double, "
            "direction string, lowest_price double, highest_price double, volume double",
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def write_metrics(metrics: DataFrame, batch_id: int) -> None:
            # Materialize so the aggregation runs and commits its state, even for a replayed batch.
            self.metrics.replace(materialize(metrics), batch_id=batch_id)

        ticks = decode_messages(stream, ["price", "volume"])
        metrics = summary_metrics(ticks.dropna(subset=["symbol", "ts", "price"]))
        return metrics.writeStream.outputMode("complete").foreachBatch(write_metrics)


class LatestQuotes(TableJob):
    """Upserts each symbol's latest tick into ``quotes``; a late tick never replaces a newer one."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        quote_ddl = build_columns_ddl(QUOTE_FIELDS, "double")
        self.quotes = self.table(
            "quotes", f"symbol string, seq bigint, ts timestamp, {quote_ddl}"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        def get_latest_quotes(ticks: DataFrame) -> DataFrame:
            latest_quote = F.max(F.struct("ts", "seq", *QUOTE_FIELDS)).alias("quote")
            return ticks.groupBy("symbol").agg(latest_quote).select("symbol", "quote.*")

        self.quotes.fold(
            topic_ticks(batch).drop("msg_time"), get_latest_quotes, batch_id
        )


class DistinctTicks(TableJob):
    """Deduplicates ticks into ``ticks``, keeping the lowest offset, however late duplicates arrive.

    No watermark can bound that delay, so each batch is anti-joined against the table itself. Reads
    are pruned to the batch's days and time ranges, and only ticks at its timestamps are compared.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ticks = self.table("ticks", TICKS, day_of="ts")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        dedup_keys = ("symbol", "ts", *QUOTE_FIELDS)
        incoming = (
            topic_ticks(batch).groupBy(*dedup_keys).agg(F.min("seq").alias("seq"))
        )
        if self.ticks.exists:
            incoming = materialize(incoming)
            existing = self._stored_around(incoming)
            incoming = incoming.join(
                existing,
                [incoming[c].eqNullSafe(existing[c]) for c in dedup_keys],
                "anti",
            )
        self.ticks.append(incoming, batch_id)

    def _stored_around(self, incoming: DataFrame) -> DataFrame:
        ts_micros = F.unix_micros("ts")
        by_day = incoming.groupBy(time_bucket("ts", DAY))
        time_ranges = by_day.agg(F.min(ts_micros), F.max(ts_micros)).collect()
        stored_days = set(self.ticks.days())
        day_filters = {
            day: f"ts >= timestamp_micros({min_micros}) AND ts <= timestamp_micros({max_micros})"
            for day, min_micros, max_micros in time_ranges
            if day in stored_days
        }
        existing = self.ticks.read(day_filters).where(
            " OR ".join(["false", *day_filters.values()])
        )
        return lookup_join(
            existing, incoming.select("symbol", "ts").distinct(), ("symbol", "ts")
        )


class MinuteCandles(TableJob):
    """Maintains one-minute ``candles``, including incomplete ones.

    Ticks that exceed the allowed lag are routed to ``too_late``. Each batch appends partial candles
    that are merged on read. ``drain`` persists the merged candles.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        allowed_lag_seconds: float = ALLOWED_LAG_SECONDS,
    ):
        super().__init__(spark, folder)
        self.allowed_lag_seconds = allowed_lag_seconds
        schema = f"symbol string, minute_start timestamp, {CANDLE_STATE_SCHEMA}"
        self.candles = self.table(
            "candles", schema, day_of="minute_start", merge=_merge_partial_candles
        )
        self.too_late = self.table("too_late", f"{TICKS}, msg_time timestamp")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_on_time = _is_within_allowed_lag(self.allowed_lag_seconds)
        with cached(topic_ticks(batch)) as ticks:
            run_concurrently(
                self.spark,
                lambda: self.candles.append(
                    aggregate_by_minute(ticks.where(is_on_time)), batch_id
                ),
                lambda: self.too_late.append(
                    ticks.where(~is_on_time).hint("rebalance"), batch_id
                ),
            )

    def drain(self, stream: DataFrame) -> Self:
        super().drain(stream).candles.merge_parts()
        return self

    def read(self) -> DataFrame:
        """Return the OHLC candle and tick count for each symbol and minute."""
        return self.candles.read().select(
            "symbol", "minute_start", *ohlc_columns(), "ticks"
        )


def _merge_partial_candles(parts: DataFrame) -> DataFrame:
    return parts.groupBy("symbol", "minute_start").agg(*merge_candle_states())


class FeedSessions(TableJob):
    """Sessionizes each symbol's ticks into ``sessions``, with a maximum gap of one minute.

    Ticks in the same minute always share a session, so each batch is pre-aggregated by minute.
    These partial aggregates are merged with the open sessions and may bridge two of them. A session
    is closed and moved to its last day's partition once broker time shows that no on-time tick can
    extend it. Closed partitions are re-read only if broker time moves backwards.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        allowed_lag_seconds: float = ALLOWED_LAG_SECONDS,
    ):
        super().__init__(spark, folder)
        self.allowed_lag_seconds = allowed_lag_seconds
        schema = (
            f"symbol string, {CANDLE_STATE_SCHEMA}, closed timestamp, horizon bigint"
        )
        self.sessions = self.table("sessions", schema, day_of="closed")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        ticks = topic_ticks(batch, ["close"]).where(
            _is_within_allowed_lag(self.allowed_lag_seconds)
        )
        partials = materialize(
            aggregate_by_minute(ticks, F.min(F.unix_micros("msg_time")).alias("clock"))
        )
        min_broker_micros = partials.agg(F.min("clock")).first()[0]
        if min_broker_micros is None:
            return
        cutoff_micros = min_broker_micros - round(
            (self.allowed_lag_seconds + MINUTE) * MICROS_PER_SECOND
        )
        days = [None]
        if (
            not self.sessions.read(days)
            .where(F.col("horizon") > cutoff_micros)
            .isEmpty()
        ):
            days += [
                day
                for day in self.sessions.days()
                if day >= cutoff_micros // MICROS_PER_SECOND // DAY
            ]
        partials = partials.drop("minute_start", "clock")
        partials = partials.unionByName(
            self.sessions.read(days).select(*partials.columns)
        )

        blocks = split(partials, order=("first",), before=1)
        gap_seconds = seconds_between(F.lag("reach").over(blocks.window), "first.ts")
        sessions = (
            blocks.running({"reach": (F.max, F.col("last.ts"))})
            .with_columns({"opens": F.when(gap_seconds <= MINUTE, 0).otherwise(1)})
            .without_overlap()
            .running({"session": (F.sum, F.col("opens"))})
            .own_rows()
            .groupBy("symbol", "session")
            .agg(*merge_candle_states())
        )
        closed_ts = F.when(F.unix_micros("last.ts") < cutoff_micros, F.col("last.ts"))
        updated_sessions = sessions.withColumns(
            {"closed": closed_ts, "horizon": F.lit(cutoff_micros)}
        )
        self.sessions.replace(updated_sessions, days, batch_id)
        self.sessions.gather()

    def read(self) -> DataFrame:
        """Return all sessions, including open ones."""
        return self.sessions.read().selectExpr(
            "symbol",
            "first.ts AS start_ts",
            "last.ts AS end_ts",
            "ticks",
            "first.close AS first_close",
            "last.close AS last_close",
        )
