"""End-to-end pipeline under one folder: feed, topic, consumers, results store and dashboard."""

from concurrent.futures import ThreadPoolExecutor
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.aggregates import (
    PARTIAL_METRICS_SCHEMA,
    latest,
    merge_price_metrics,
    partial_price_metrics,
)
from tickloom.functions.market import error_pct
from tickloom.operators.indicators import DEFAULT_WINDOWS, Windows
from tickloom.operators.messages import decode_messages, read_responses
from tickloom.operators.models import PriceModels
from tickloom.operators.predictions import SEQUENCE_LENGTH
from tickloom.schemas import build_columns_ddl
from tickloom.session import run_concurrently
from tickloom.sources.topics import FolderTopic, Topic
from tickloom.streaming.consumers import IndicatorJob, PredictionJob
from tickloom.streaming.dashboard import LiveDashboard
from tickloom.streaming.posts import POST_LINEAGE_SCHEMA, Inbox, ResultsStore
from tickloom.streaming.producer import Poller, Publisher

# In a multi-partition topic, an offset alone does not uniquely identify a tick.
_TICK_KEY_COLUMNS = ["seq", "symbol"]
_LATEST_INDICATOR_COLUMNS = ("rsi", "bb_mid", "macd")
_POLL_INTERVAL_SECONDS = 1


class MarketSystem:
    """Runs each stage as a streaming query with its own checkpoint, so each resumes independently.

    The indicator and prediction jobs consume ``topic`` and post to a shared ``store``, which is a
    ``LiveDashboard`` if ``with_charts`` is set. The topic is fed by a poller, a stream of recorded
    responses, or an external producer.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        models: PriceModels,
        windows: Windows = DEFAULT_WINDOWS,
        topic: Topic | None = None,
        sequence_length: int = SEQUENCE_LENGTH,
        with_charts: bool = False,
    ):
        self.spark = spark
        self.inbox = Inbox(f"{folder}/inbox")
        self.topic = topic or FolderTopic(f"{folder}/topic")
        self.publisher = Publisher(spark, f"{folder}/publisher", self.topic)
        self.indicators = IndicatorJob(
            spark, f"{folder}/indicators", windows, self.inbox
        )
        self.predictions = PredictionJob(
            spark, f"{folder}/predictions", models, self.inbox, sequence_length
        )
        if with_charts:
            self.store = LiveDashboard(
                spark, f"{folder}/store", POST_LINEAGE_SCHEMA, windows
            )
        else:
            self.store = ResultsStore(spark, f"{folder}/store", POST_LINEAGE_SCHEMA)
        aggregates_ddl = f"ticks bigint, scored bigint, {build_columns_ddl(('errors', *_LATEST_INDICATOR_COLUMNS), 'double')}"
        self._daily = self.store.table(
            "daily",
            f"symbol string, {PARTIAL_METRICS_SCHEMA}, {aggregates_ddl}",
            day_of="first.ts",
        )

    def start(
        self, responses: DataFrame | None = None, interval_seconds: float | None = None
    ) -> list[StreamingQuery]:
        """Start all stages; they run until their queries are stopped."""
        queries = (
            []
            if responses is None
            else [self.publisher.start(responses, interval_seconds)]
        )
        for job in (self.indicators, self.predictions):
            queries.append(job.start(self.topic.stream(self.spark), interval_seconds))
        return [
            *queries,
            self.store.start(self.inbox.stream(self.spark), interval_seconds),
        ]

    def drain(self, responses: DataFrame | None = None) -> Self:
        """Process all currently available data through every stage, then stop."""
        if responses is not None:
            self.publisher.drain(responses)
        run_concurrently(
            self.spark,
            lambda: self.indicators.drain(self.topic.stream(self.spark)),
            lambda: self.predictions.drain(self.topic.stream(self.spark)),
        )
        self.store.drain(self.inbox.stream(self.spark))
        return self

    def run(self, poller: Poller, interval_seconds: float | None = None) -> Self:
        """Run all stages until the poller feeding ``topic`` ends or is stopped, or a stage fails.

        Data polled up to that point still reaches the store.
        """
        poller.resume()
        queries = self.start(interval_seconds=interval_seconds)

        def monitor_queries() -> None:
            try:
                while not any(
                    query.awaitTermination(_POLL_INTERVAL_SECONDS) for query in queries
                ):
                    continue
            finally:
                poller.stop()

        with ThreadPoolExecutor(1) as pool:
            pool.submit(monitor_queries)
            try:
                poller.run()
                for query in queries:
                    query.processAllAvailable()
            finally:
                for query in queries:
                    query.stop()
        return self

    def trace(self, poll_log: DataFrame) -> DataFrame:
        """Join each request in a poller's log to its topic message and stored results.

        Requires a topic whose offsets equal the request IDs, such as a ``FolderTopic``.
        """
        requests = read_responses(poll_log).selectExpr(
            "symbol AS asked_symbol",
            "poll_round",
            "status",
            "fetched_at",
            "outcome",
            "request_id",
        )
        messages = decode_messages(self.topic.read(self.spark), ()).select(
            *_TICK_KEY_COLUMNS
        )
        indicators, predictions = self._by_job(self.store.records.read())
        indicators = indicators.select(
            *_TICK_KEY_COLUMNS, "late", *_LATEST_INDICATOR_COLUMNS
        )
        results = messages.join(indicators, _TICK_KEY_COLUMNS, "left").join(
            predictions, _TICK_KEY_COLUMNS, "left"
        )
        return requests.join(results, F.expr("request_id = seq"), "left").drop(
            "request_id"
        )

    def dashboard(self) -> DataFrame:
        """Return each symbol's price metrics, latest indicators and mean error from the store.

        Indicator and prediction records are joined per tick, but only for changed day partitions.
        """
        records = self.store.records
        changed_days = records.days_changed_since(self._daily.last_batch)
        indicators, predictions = self._by_job(records.read(changed_days))
        joined = indicators.withColumn("ts", F.col("tick_ts")).join(
            predictions, _TICK_KEY_COLUMNS, "left"
        )
        error = error_pct("price", "predicted_price")
        daily_aggregates = joined.groupBy("symbol", "day").agg(
            *partial_price_metrics(),
            F.count("*").alias("ticks"),
            F.count(error).alias("scored"),
            F.sum(error).alias("errors"),
            *(latest(name).alias(name) for name in _LATEST_INDICATOR_COLUMNS),
        )
        self._daily.replace(daily_aggregates, changed_days, batch_id=records.version)
        return (
            self._daily.read()
            .groupBy("symbol")
            .agg(
                F.sum("ticks").alias("ticks"),
                *merge_price_metrics(),
                *(
                    F.max_by(name, "last").alias(name)
                    for name in _LATEST_INDICATOR_COLUMNS
                ),
                F.try_divide(F.sum("errors"), F.sum("scored")).alias("mean_error_pct"),
            )
        )

    @staticmethod
    def _by_job(records: DataFrame) -> tuple[DataFrame, DataFrame]:
        indicators = records.where("job = 'indicator'").drop("predicted_price")
        return indicators, records.where("job = 'prediction'").select(
            *_TICK_KEY_COLUMNS, "predicted_price"
        )
