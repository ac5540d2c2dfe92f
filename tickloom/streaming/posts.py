"""Streaming jobs that consume the posts sent to the results store."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    add_seconds,
    time_bucket,
    interval_start,
    seconds_between,
)
from tickloom.operators.records import (
    IS_RECORD,
    TICK_KEY,
    posted_predictions,
    read_posts,
    result_records,
)
from tickloom.schemas import RESULT_POSTS, RESULT_RECORDS
from tickloom.session import cached
from tickloom.sources.files import Folder, write_files_if_absent, stream_files
from tickloom.streaming.job import TableJob

_POST_METADATA_COLUMNS = ("post_id", "posted_at", "new")
_SOURCE_JOBS = ("indicator", "prediction")
# Lineage fields missing from a record's JSON body, passed through the inbox as extra columns.
POST_LINEAGE_SCHEMA = "job string, seq bigint, tick_ts timestamp, late boolean"


@dataclass(frozen=True)
class Inbox:
    """A file-based queue from the indicator and prediction jobs, wherever they run, to a store."""

    path: str

    def deliver(self, records: DataFrame, job: str, batch_id: int) -> None:
        """Write a job's batch of records, including their ``body``, to the inbox exactly once."""
        metadata = {
            "post_id": F.shiftleft("seq", 1) + _SOURCE_JOBS.index(job),
            "posted_at": F.current_timestamp(),
            "job": F.lit(job),
            "tick_ts": F.col("ts"),
        }
        posts = records.withColumns(metadata).to(
            StructType.fromDDL(f"{RESULT_POSTS}, {POST_LINEAGE_SCHEMA}")
        )
        write_files_if_absent(posts, self.path, f"{job}-{batch_id:012}")

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the posts as a stream."""
        Folder(spark, self.path).create()
        return stream_files(
            spark, self.path, f"{RESULT_POSTS}, {POST_LINEAGE_SCHEMA}", any_order=True
        )


class ResultsStore(TableJob):
    """Appends valid posts to ``records``, partitioned by day, and invalid ones to ``quarantine``.

    ``extra_schema`` is the DDL of additional post columns to keep, such as ``POST_LINEAGE_SCHEMA``.
    """

    def __init__(self, spark: SparkSession, folder: str, extra_schema: str = ""):
        super().__init__(spark, folder)
        schema_suffix = f", {extra_schema}" if extra_schema else ""
        self.records = self.table(
            "records", RESULT_RECORDS + schema_suffix, day_of="ts"
        )
        self.quarantine = self.table("quarantine", RESULT_POSTS + schema_suffix)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        body_if_rejected = F.expr(f"if({IS_RECORD}, NULL, body)")
        with cached(read_posts(batch).withColumn("body", body_if_rejected)) as posts:
            rejected = posts.where(f"NOT ({IS_RECORD})").hint("rebalance")
            # Write sequentially: concurrent writes would both miss the cache and parse the posts.
            self.records.append(posts.where(IS_RECORD), batch_id)
            self.quarantine.append(rejected, batch_id)

    def inventory(self) -> DataFrame:
        """Summarize the stored records by day and symbol."""
        return (
            self.records.read()
            .groupBy("day", "symbol")
            .agg(
                F.expr("count_if(kind = 'indicator')").alias("indicator_records"),
                F.expr("count_if(kind = 'prediction')").alias("prediction_records"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                F.max("post_id").alias("last_post_id"),
            )
        )


class ErrorTrend(TableJob):
    """Tracks each symbol's prediction error over sliding windows with a one-minute slide.

    Each batch appends partial aggregates to ``trend`` that are merged on read, so a record updates
    its windows no matter how late it arrives. ``drain`` persists the merged aggregates. Records are
    pre-aggregated by minute before being exploded into windows.
    """

    def __init__(self, spark: SparkSession, folder: str, window_minutes: int = 5):
        super().__init__(spark, folder)
        self.minutes = window_minutes
        self.trend = self.table(
            "trend",
            "symbol string, interval_start timestamp, "
            "predictions bigint, total double, worst double",
            day_of="interval_start",
            merge=_merge_error_aggregates,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        errors = (
            posted_predictions(batch)
            .where("price != 0")
            .select(
                "symbol",
                interval_start("ts", MINUTE).alias("interval_start"),
                F.lit(1).alias("predictions"),
                F.col("error_pct").alias("total"),
                F.col("error_pct").alias("worst"),
            )
        )
        window_starts = [
            add_seconds("interval_start", -i * MINUTE) for i in range(self.minutes)
        ]
        partials = _merge_error_aggregates(errors).withColumn(
            "interval_start", F.explode(F.array(*window_starts))
        )
        self.trend.append(partials, batch_id)

    def drain(self, stream: DataFrame) -> Self:
        super().drain(stream).trend.merge_parts()
        return self

    def read(self) -> DataFrame:
        """Return the mean and maximum error for each symbol and window."""
        return self.trend.read().selectExpr(
            "symbol",
            "interval_start",
            "predictions",
            "total / predictions AS mean_error_pct",
            "worst AS max_error_pct",
        )


def _merge_error_aggregates(sums: DataFrame) -> DataFrame:
    return sums.groupBy("symbol", "interval_start").agg(
        F.sum("predictions").alias("predictions"),
        F.sum("total").alias("total"),
        F.max("worst").alias("worst"),
    )


class ResultJoin(TableJob):
    """Joins a tick's indicator and prediction records posted at most ``wait_seconds`` apart.

    Posts must arrive in ``posted_at`` order. Matches are appended to ``joined`` immediately, and
    unmatched indicator records once they time out. ``waiting`` buffers predictions for twice the
    timeout, so it always contains every prediction that a buffered indicator record has matched.
    """

    def __init__(self, spark: SparkSession, folder: str, wait_seconds: int = MINUTE):
        super().__init__(spark, folder)
        self.wait_seconds = wait_seconds
        payload_ddl = (
            "symbol string, ts timestamp, close double, rsi double, macd double, "
            "predicted_price double"
        )
        post_ids_ddl = "indicator_post_id bigint, prediction_post_id bigint"
        self.joined = self.table("joined", f"{post_ids_ddl}, {payload_ddl}")
        metadata_ddl = "post_id bigint, posted_at timestamp, kind string"
        self.waiting = self.table("waiting", f"{metadata_ddl}, {payload_ddl}")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.waiting.holds_batch(batch_id):
            return
        incoming = result_records(batch, ["close", "rsi", "macd"]).withColumn(
            "new", F.lit(True)
        )
        with cached(incoming.unionByName(self._waiting())) as records:
            latest_micros = (
                records.agg(F.max(F.unix_micros("posted_at"))).first()[0] or 0
            )
            elapsed_timeouts = (latest_micros - F.unix_micros("posted_at")) / (
                self.wait_seconds * MICROS_PER_SECOND
            )
            should_emit = F.when(F.isnull("prediction_post_id"), elapsed_timeouts > 1)
            should_emit = should_emit.otherwise(F.expr("new OR prediction_new"))
            self.joined.append(self._pairs(records).where(should_emit), batch_id)
            unexpired = records.where(
                elapsed_timeouts <= F.expr("if(kind = 'prediction', 2, 1)")
            )
            self.waiting.replace(unexpired.hint("rebalance"), batch_id=batch_id)

    def read(self) -> DataFrame:
        """Return the joined rows plus the buffered indicator records that are still unmatched."""
        joined = self.joined.read()
        unmatched = self._pairs(self._waiting()).where("prediction_post_id IS NULL")
        return joined.unionByName(unmatched.select(*joined.columns))

    def _waiting(self) -> DataFrame:
        return self.waiting.read().withColumn("new", F.lit(False))

    def _pairs(self, records: DataFrame) -> DataFrame:
        """Left-join on tick key and ``posted_at`` bucket to avoid comparing distant duplicates."""
        timeout = self.wait_seconds
        indicators = (
            records.where("kind = 'indicator'")
            .drop("predicted_price")
            .withColumnRenamed("post_id", "indicator_post_id")
            .withColumn("slot", time_bucket("posted_at", 2 * timeout))
        )
        buckets = [
            time_bucket(add_seconds("posted_at", n), 2 * timeout)
            for n in (-timeout, timeout)
        ]
        predictions = records.where("kind = 'prediction'").select(
            *(
                F.col(name).alias(f"prediction_{name}")
                for name in (*TICK_KEY, *_POST_METADATA_COLUMNS)
            ),
            F.explode(F.array(*buckets)).alias("prediction_slot"),
            "predicted_price",
        )
        join_conditions = [
            F.expr(f"{name} = prediction_{name}") for name in (*TICK_KEY, "slot")
        ]
        join_conditions.append(
            F.abs(seconds_between("posted_at", "prediction_posted_at")) <= timeout
        )
        return indicators.join(predictions, join_conditions, "left")
