"""Batch processing of feed responses and the tick topic."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.times import format_utc_timestamp
from tickloom.jobs.archive import TickArchive, republish, screen_topic
from tickloom.operators import quality
from tickloom.operators.messages import decode_messages
from tickloom.schemas import QUOTE_FIELDS, TICK_FIELDS
from tickloom.session import new_scratch_path
from tickloom.sources.inputs import Inputs
from tickloom.sources.topics import FolderTopic


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).payloads("tick_messages")


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's failure rate and longest failure streak per symbol and day."""
    return quality.fetch_health(Inputs(spark, data_dir).payloads("ticker_responses"))


def tick_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode messages into typed ticks with formatted timestamps; unparseable fields are null."""
    ticks_df = decode_messages(_read_messages(spark, data_dir))
    return ticks_df.select(
        *TICK_FIELDS, format_utc_timestamp("ts").alias("timestamp_readable")
    )


def tick_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined messages with their rejection reason and payload size."""
    _, quarantine = screen_topic(
        _read_messages(spark, data_dir), new_scratch_path(spark, "screened-topic")
    )
    size_expr = "bigint(nvl(length(msg_value), 0)) AS value_bytes"
    return quarantine.read().selectExpr("msg_offset", "msg_time", "reason", size_expr)


def topic_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the topic's ingestion lag and out-of-order and duplicate tick counts per symbol."""
    return quality.topic_audit(_read_messages(spark, data_dir))


def tick_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive to a new topic, then read back and decode the messages."""
    topic = FolderTopic(new_scratch_path(spark, "replay-topic"))
    republish(Inputs(spark, data_dir).table("ticks"), topic)
    cast_exprs = (f"string({name}) AS {name}" for name in ("msg_key", "msg_value"))
    ticks_df = decode_messages(topic.read(spark))
    return ticks_df.selectExpr("seq", *cast_exprs, "symbol", "ts", *QUOTE_FIELDS)


def tick_archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's ticks into the archive, keyed by symbol and timestamp."""
    archive = TickArchive(spark, new_scratch_path(spark, "tick-archive"))
    archive.merge_ticks(Inputs(spark, data_dir).table("ticks"))
    archive.merge_messages(_read_messages(spark, data_dir))
    return archive.read()
