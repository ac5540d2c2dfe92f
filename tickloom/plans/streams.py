"""Plans that run each streaming job over an input table until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.documents import parse_json_document
from tickloom.operators.models import PriceModels
from tickloom.operators.skew import lookup_join
from tickloom.schemas import (
    FEED_FIELDS,
    INDICATOR_FIELDS,
    PREDICTION_RECORD_FIELDS,
    RECORD_NUMERIC_FIELDS,
    TICK_FIELDS,
    build_columns_ddl,
)
from tickloom.session import new_scratch_path
from tickloom.sources.files import Folder
from tickloom.sources.http import DRY_RUN
from tickloom.sources.inputs import Inputs
from tickloom.sources.topics import FolderTopic
from tickloom.streaming import posts, views
from tickloom.streaming.consumers import IndicatorJob, PredictionJob, RsiAlerts
from tickloom.streaming.dashboard import LiveDashboard
from tickloom.streaming.producer import Publisher, Rekeyer
from tickloom.streaming.system import MarketSystem

_TICK = ("seq", "symbol", "ts", "close")


def _read_message_stream(
    spark: SparkSession, data_dir: str, any_order: bool = False
) -> DataFrame:
    return Inputs(spark, data_dir).stream("tick_messages", any_order)


def _read_post_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).stream("result_posts", any_order=True)


def ticker_publish_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed responses to a topic and return the messages parsed into columns."""
    job_dir = new_scratch_path(spark, "publisher")
    topic = FolderTopic(f"{job_dir}/topic")
    Publisher(spark, job_dir, topic).drain(
        Inputs(spark, data_dir).stream("ticker_responses")
    )
    payload_schema = (
        f"struct<{build_columns_ddl(FEED_FIELDS, 'string')}, timestamp double>"
    )
    published_df = topic.read(spark).withColumn(
        "fields", parse_json_document("msg_value", payload_schema)
    )
    return published_df.selectExpr(
        "msg_offset AS request_id", "string(msg_key) msg_key", "fields.*"
    )


def indicator_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming indicator job on the tick topic and return the stored records."""
    job = IndicatorJob(spark, new_scratch_path(spark, "indicator-job"), store=DRY_RUN)
    records_df = job.drain(_read_message_stream(spark, data_dir)).records.read()
    return records_df.select(*TICK_FIELDS, "timestamp", *INDICATOR_FIELDS, "late")


def stream_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming indicator job with its state initialized from the tick archive."""
    job = IndicatorJob(spark, new_scratch_path(spark, "warm-indicator-job"))
    job.warm_up(Inputs(spark, data_dir).table("ticks"))
    records_df = job.drain(_read_message_stream(spark, data_dir)).records.read()
    return records_df.select(*_TICK, "late", "tick_number", *INDICATOR_FIELDS)


def indicator_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming indicator table after reprocessing late ticks in event-time order."""
    job = IndicatorJob(spark, new_scratch_path(spark, "indicator-job"))
    job.drain(_read_message_stream(spark, data_dir)).repair()
    return job.records.read().selectExpr(
        *_TICK, "late AS was_late", "live_rsi", *INDICATOR_FIELDS
    )


def prediction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming prediction job on the tick topic and return the stored records."""
    models = PriceModels(Inputs(spark, data_dir).table("price_models"))
    job = PredictionJob(
        spark, new_scratch_path(spark, "prediction-job"), models, store=DRY_RUN
    )
    records_df = job.drain(
        _read_message_stream(spark, data_dir, any_order=True)
    ).records.read()
    return records_df.select(
        *dict.fromkeys(("seq", "symbol", "ts", *PREDICTION_RECORD_FIELDS))
    )


def feed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the feed responses and return dashboard metrics per symbol."""
    inputs = Inputs(spark, data_dir)
    models = PriceModels(inputs.table("price_models"))
    system = MarketSystem(spark, new_scratch_path(spark, "system"), models)
    return system.drain(inputs.stream("ticker_responses")).dashboard()


def stream_rsi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised when a symbol's live RSI enters the overbought or oversold zone."""
    job = RsiAlerts(spark, new_scratch_path(spark, "rsi-alerts"))
    return job.drain(_read_message_stream(spark, data_dir)).alerts.read()


def stream_metrics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-symbol metrics published by the latest refresh."""
    job = views.LiveMetrics(spark, new_scratch_path(spark, "live-metrics"))
    return job.drain(
        _read_message_stream(spark, data_dir, any_order=True)
    ).metrics.read()


def stream_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote for each symbol in the tick topic."""
    job = views.LatestQuotes(spark, new_scratch_path(spark, "latest-quotes"))
    return job.drain(
        _read_message_stream(spark, data_dir, any_order=True)
    ).quotes.read()


def stream_tick_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the tick stream by dropping resent ticks."""
    job = views.DistinctTicks(spark, new_scratch_path(spark, "distinct-ticks"))
    return (
        job.drain(_read_message_stream(spark, data_dir))
        .ticks.read()
        .select(*TICK_FIELDS)
    )


def stream_minute_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into one-minute OHLC candles, dropping those over ten minutes late."""
    job = views.MinuteCandles(spark, new_scratch_path(spark, "minute-candles"))
    return job.drain(_read_message_stream(spark, data_dir, any_order=True)).read()


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's ticks into periods of continuous feed activity."""
    job = views.FeedSessions(spark, new_scratch_path(spark, "feed-sessions"))
    return job.drain(_read_message_stream(spark, data_dir)).read()


def results_store_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all posts into the results store and summarize its contents per day and symbol."""
    job = posts.ResultsStore(spark, new_scratch_path(spark, "results-store"))
    return job.drain(_read_post_stream(spark, data_dir)).inventory()


def stream_error_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prediction error per symbol over five-minute windows that slide every minute."""
    job = posts.ErrorTrend(spark, new_scratch_path(spark, "error-trend"))
    return job.drain(_read_post_stream(spark, data_dir)).read()


def stream_result_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each indicator record to predictions for the same tick posted within a minute."""
    job = posts.ResultJoin(spark, new_scratch_path(spark, "result-join"))
    return job.drain(Inputs(spark, data_dir).stream("result_posts")).read()


def live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each live dashboard chart point to its symbol's metric cards and price axis bounds."""
    job = LiveDashboard(spark, new_scratch_path(spark, "live-dashboard"))
    cards_df, charts_df = job.drain(_read_post_stream(spark, data_dir)).view(None)
    return lookup_join(charts_df, cards_df, ["symbol"], "left").select(
        *charts_df.columns, *cards_df.columns[1:]
    )


def shared_store_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the indicator and prediction jobs on the tick topic and read their shared store."""
    inputs = Inputs(spark, data_dir)
    models = PriceModels(inputs.table("price_models"))
    topic = FolderTopic(inputs.path("tick_messages"))
    system = MarketSystem(
        spark, new_scratch_path(spark, "system"), models, topic=topic
    ).drain()
    return system.store.records.read().select(
        "job", "seq", "post_id", "kind", "symbol", "ts", *RECORD_NUMERIC_FIELDS
    )


def topic_rekey_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey messages by symbol into eight partitions and return their partitions and offsets."""
    job_dir = new_scratch_path(spark, "rekeyer")
    topic = FolderTopic(f"{job_dir}/topic")
    Folder(spark, topic.path).create()
    Rekeyer(spark, job_dir, topic).drain(_read_message_stream(spark, data_dir))
    return topic.read_as_sent(spark).selectExpr(
        "msg_partition",
        "msg_offset",
        "seq AS source_offset",
        "string(msg_key) AS msg_key",
        "sha2(msg_value, 256) AS value_sha256",
    )
