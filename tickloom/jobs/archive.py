"""Batch jobs that move ticks between the topic, dump files and the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, interval_start
from tickloom.operators.messages import (
    MESSAGE_KEY,
    REJECTED_MESSAGES_SCHEMA,
    IS_VALID_TICK,
    accepted_ticks,
    decode_values,
    encode_ticks,
    rejected_messages,
    topic_ticks,
    validate_messages,
)
from tickloom.operators.ticks import filter_valid_ticks
from tickloom.schemas import QUOTE_FIELDS, TICK_FIELDS, TICKS, build_columns_ddl
from tickloom.session import cached, ensure_parallelism, run_concurrently
from tickloom.sources.tables import Days, Table
from tickloom.sources.topics import Topic


def republish(ticks: DataFrame, topic: Topic, key: str | None = MESSAGE_KEY) -> None:
    """Deduplicate archived ticks and publish them in order so that consumers can replay history."""
    topic.publish_in_order(encode_ticks(ticks.distinct(), key))


def screen_topic(messages: DataFrame, output_dir: str) -> tuple[Table, Table]:
    """Write valid messages to ``ticks`` and rejected messages, with a reason, to ``quarantine``."""
    spark = messages.sparkSession
    ticks = Table(spark, f"{output_dir}/ticks", TICKS)
    quarantine = Table(spark, f"{output_dir}/quarantine", REJECTED_MESSAGES_SCHEMA)
    with cached(validate_messages(messages)) as validated:
        run_concurrently(
            spark,
            lambda: ticks.replace(accepted_ticks(validated)),
            lambda: quarantine.replace(rejected_messages(validated)),
        )
    return ticks, quarantine


def load_dump(
    spark: SparkSession, dump_path: str, output_dir: str
) -> tuple[Table, Table]:
    """Load JSON-lines topic dumps into the ``ticks`` (day-partitioned) and ``quarantine`` tables.

    Each row records its source file, so reloading a file replaces only its rows. Each file's day
    partitions are logged before the write, so a reload rewrites only those partitions.
    """
    schema = f"symbol string, ts timestamp, {build_columns_ddl(QUOTE_FIELDS, 'double')}, file string"
    ticks = Table(spark, f"{output_dir}/ticks", schema, day_of="ts")
    quarantine = Table(spark, f"{output_dir}/quarantine", "file string, line binary")
    load_log = Table(spark, f"{output_dir}/loads", "file string, ts timestamp")
    lines = ensure_parallelism(
        spark.read.text(dump_path).selectExpr("value", "_metadata.file_path AS file")
    )
    decoded = decode_values(
        lines.where(F.col("value").rlike(r"\S")), "value"
    ).selectExpr(
        "symbol",
        "ts",
        *QUOTE_FIELDS,
        "file",
        f"if({IS_VALID_TICK}, NULL, binary(value)) AS line",
    )
    with cached(decoded) as rows:
        source_files = rows.select("file").distinct()
        valid_ticks = rows.where("line IS NULL").drop("line")
        affected_days = ticks.days_of(
            load_log.read().join(source_files, "file", "semi")
        )
        load_log.append(
            valid_ticks.select("file", interval_start("ts", DAY).alias("ts")).distinct()
        )

        def replace_file_rows(
            table: Table, new_rows: DataFrame, days: Days | None = None
        ) -> None:
            retained_rows = (
                table.read(days).drop("day").join(source_files, "file", "anti")
            )
            table.replace(retained_rows.unionByName(new_rows), days)

        rejected_lines = (
            rows.where("line IS NOT NULL").select("file", "line").hint("rebalance")
        )
        run_concurrently(
            spark,
            lambda: replace_file_rows(ticks, valid_ticks, affected_days),
            lambda: replace_file_rows(quarantine, rejected_lines),
        )
    return ticks, quarantine


def build_load_report(ticks: Table) -> DataFrame:
    """Summarize a loaded tick table by day and symbol."""
    has_null_quote_field = F.expr(
        " OR ".join(f"{name} IS NULL" for name in QUOTE_FIELDS)
    )
    return (
        ticks.read()
        .groupBy("day", "symbol")
        .agg(
            F.count("*").alias("ticks"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min("close").alias("lowest_close"),
            F.max("close").alias("highest_close"),
            F.count_if(has_null_quote_field).alias("incomplete"),
        )
    )


class TickArchive:
    """A day-partitioned table with one tick per symbol and timestamp.

    Topic messages take precedence over archived ticks, with ties broken by the highest ``seq``.
    Merges are order-independent and idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark, path, f"{TICKS}, archived boolean, sent boolean", day_of="ts"
        )

    def merge_ticks(self, ticks: DataFrame) -> None:
        """Upsert archived ticks."""
        self._merge(filter_valid_ticks(ticks, "close", *QUOTE_FIELDS), sent=False)

    def merge_messages(self, messages: DataFrame) -> None:
        """Upsert the topic's ticks, rewriting only the affected day partitions."""
        self._merge(topic_ticks(messages), sent=True)

    def read(self) -> DataFrame:
        """Return each tick with its merge action: kept, inserted or updated."""
        action = "CASE WHEN NOT sent THEN 'kept' WHEN archived THEN 'updated' ELSE 'inserted' END"
        ticks = self.table.read().withColumn("action", F.expr(action))
        return ticks.select("symbol", "ts", "seq", *QUOTE_FIELDS, "action")

    def _merge(self, ticks: DataFrame, sent: bool) -> None:
        source_flags = {"archived": F.lit(not sent), "sent": F.lit(sent)}
        self.table.fold(
            ticks.select(*TICK_FIELDS).withColumns(source_flags), _deduplicate_ticks
        )


def _deduplicate_ticks(rows: DataFrame) -> DataFrame:
    preferred_tick = F.max(F.struct("sent", "seq", *QUOTE_FIELDS)).alias("winner")
    merged = rows.groupBy("symbol", "ts").agg(
        preferred_tick, F.max("archived").alias("archived")
    )
    return merged.select("symbol", "ts", "archived", "winner.*")
