"""Command-line interface with one subcommand per job."""

import argparse
import dataclasses
import functools
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.jobs import archive, backfills, charts
from tickloom.jobs.history import IndicatorHistory
from tickloom.learning.next_close import evaluate_price_models, held_out_loss
from tickloom.operators.indicators import Windows
from tickloom.operators.messages import MESSAGE_KEY
from tickloom.operators.models import PriceModels
from tickloom.operators.predictions import SEQUENCE_LENGTH
from tickloom.operators.records import serialize_records, result_records
from tickloom.operators.ticks import filter_valid_ticks
from tickloom.plans.catalog import discover_queries
from tickloom.session import session_builder, ensure_parallelism
from tickloom.sources.files import stream_files
from tickloom.sources.http import Endpoint, post_records
from tickloom.sources.tables import Table, read_table_or_parquet
from tickloom.sources.topics import FolderTopic, Topic, open_topic
from tickloom.streaming import posts, views
from tickloom.streaming.consumers import IndicatorJob, PredictionJob, RsiAlerts
from tickloom.streaming.dashboard import DEFAULT_SYMBOL, LiveDashboard
from tickloom.streaming.job import StreamJob
from tickloom.streaming.producer import Poller, Publisher, Rekeyer
from tickloom.streaming.system import MarketSystem

Command = Callable[[SparkSession, Namespace], None]

_TOPIC_VIEWS = {
    "metrics": views.LiveMetrics,
    "quotes": views.LatestQuotes,
    "distinct-ticks": views.DistinctTicks,
    "candles": views.MinuteCandles,
    "sessions": views.FeedSessions,
    "alerts": RsiAlerts,
}
_POST_VIEWS = {
    "store": posts.ResultsStore,
    "trend": posts.ErrorTrend,
    "pairs": posts.ResultJoin,
}

_make_endpoint = functools.partial(Endpoint, requests_at_once=8)

_WINDOW_OPTIONS = {
    f"--{field.name}-window": {
        "type": int,
        "default": field.default,
        "help": "default: %(default)s",
    }
    for field in dataclasses.fields(Windows)
}
_TRIGGER_OPTIONS = {
    "--interval": {"type": float, "help": "seconds between micro-batches"},
    "--once": {"action": "store_true", "help": "process what is there now, then stop"},
    "--files-per-batch": {
        "type": int,
        "help": "for a folder whose files were written in order",
    },
}
_KEY_OPTIONS = {
    "--key": {"default": MESSAGE_KEY, "help": "the message key (default: %(default)s)"},
    "--key-by-symbol": {"action": "store_const", "dest": "key", "const": None},
}
_TOPIC_OPTIONS = {
    "--topic": {
        "required": True,
        "type": open_topic,
        "help": "kafka://servers/name, or a folder",
    }
}
_FEED_OPTIONS = {
    "--feed": {
        "required": True,
        "type": _make_endpoint,
        "help": "the address of the price feed",
    }
}
_POST_TO_OPTIONS = {
    "--post-to": {"type": _make_endpoint, "help": "an address to post every record to"}
}
_SEQUENCE_LENGTH_OPTIONS = {
    "--sequence-length": {
        "type": int,
        "default": SEQUENCE_LENGTH,
        "help": "default: %(default)s",
    }
}
_POLL_OPTIONS = {
    "--pause": {
        "type": float,
        "default": 1,
        "help": "seconds between polls (default: 1)",
    }
}

_commands: dict[str, tuple[Command, dict[str, dict]]] = {}


def _register_command(
    required_paths: str, *option_groups: dict[str, dict]
) -> Callable[[Command], Command]:
    """Register a function as a subcommand with required path arguments and additional options."""
    arguments = {
        f"--{name}": {"required": True, "metavar": "PATH"}
        for name in required_paths.split()
    }
    for group in option_groups:
        arguments |= group

    def register(handler: Command) -> Command:
        _commands[handler.__name__.replace("_", "-")] = handler, arguments
        return handler

    return register


def _parse_windows(args: Namespace) -> Windows:
    return Windows(
        *(
            getattr(args, f"{field.name}_window")
            for field in dataclasses.fields(Windows)
        )
    )


def _read_ticks(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_table_or_parquet(spark, args.ticks, schemas.TICKS)


def _load_models(spark: SparkSession, args: Namespace) -> PriceModels:
    return PriceModels(read_table_or_parquet(spark, args.models, schemas.PRICE_MODELS))


def _get_source_topic(args: Namespace) -> Topic:
    if isinstance(args.topic, FolderTopic):
        return dataclasses.replace(args.topic, files_per_batch=args.files_per_batch)
    return args.topic


def _build_system(
    spark: SparkSession, args: Namespace, topic: Topic | None = None
) -> MarketSystem:
    system_args = (
        _load_models(spark, args),
        _parse_windows(args),
        topic,
        args.sequence_length,
    )
    return MarketSystem(spark, args.output, *system_args, with_charts=True)


def _build_poller(
    spark: SparkSession, args: Namespace, topic: Topic, log_path: str
) -> Poller:
    symbols = read_table_or_parquet(spark, args.symbols, "symbol string")
    return Poller(symbols, args.feed, topic, log_path, args.key, args.pause)


def _stream_posts(spark: SparkSession, args: Namespace, any_order: bool) -> DataFrame:
    return stream_files(
        spark, args.posts, schemas.RESULT_POSTS, args.files_per_batch, any_order
    )


def _stream_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    return _get_source_topic(args).stream(spark)


def _stream_responses(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_files(
        spark, args.responses, schemas.TICKER_RESPONSES, args.files_per_batch
    )


def _run_streaming_job(job: StreamJob, stream: DataFrame, args: Namespace) -> None:
    if args.once:
        job.drain(stream)
    else:
        job.watch(job.start(stream, args.interval))


def _run_stages(
    market_system: MarketSystem, responses: DataFrame | None, args: Namespace
) -> None:
    if args.once:
        market_system.drain(responses).dashboard().orderBy(
            "ticks", ascending=False
        ).show()
    else:
        market_system.start(responses, args.interval)
        market_system.spark.streams.awaitAnyTermination()


@_register_command(
    "symbols log", _FEED_OPTIONS, _TOPIC_OPTIONS, _KEY_OPTIONS, _POLL_OPTIONS
)
def poll(spark: SparkSession, args: Namespace) -> None:
    """Poll the feed for each listed symbol until interrupted, logging and publishing responses."""
    _build_poller(spark, args, args.topic, args.log).run()


@_register_command(
    "checkpoint",
    _TOPIC_OPTIONS,
    {"--to": _TOPIC_OPTIONS["--topic"], "--partitions": {"type": int, "default": 8}},
    _TRIGGER_OPTIONS,
)
def rekey(spark: SparkSession, args: Namespace) -> None:
    """Republish messages to a multi-partition topic, keyed by symbol."""
    _run_streaming_job(
        Rekeyer(spark, args.checkpoint, args.to, args.partitions),
        _stream_messages(spark, args),
        args,
    )


@_register_command(
    "responses checkpoint", _TOPIC_OPTIONS, _KEY_OPTIONS, _TRIGGER_OPTIONS
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a stream of recorded feed responses as tick messages."""
    _run_streaming_job(
        Publisher(spark, args.checkpoint, args.topic, args.key),
        _stream_responses(spark, args),
        args,
    )


@_register_command(
    "output",
    _TOPIC_OPTIONS,
    {"--ticks": {"help": "an archive to continue"}},
    _POST_TO_OPTIONS,
    _WINDOW_OPTIONS,
    _TRIGGER_OPTIONS,
)
def indicators(spark: SparkSession, args: Namespace) -> None:
    """Incrementally compute RSI, Bollinger Bands and MACD for the ticks on the topic."""
    job = IndicatorJob(spark, args.output, _parse_windows(args), args.post_to)
    if args.ticks:
        job.warm_up(_read_ticks(spark, args))
    _run_streaming_job(job, _stream_messages(spark, args), args)


@_register_command(
    "models output",
    _TOPIC_OPTIONS,
    _POST_TO_OPTIONS,
    _SEQUENCE_LENGTH_OPTIONS,
    _TRIGGER_OPTIONS,
)
def predictions(spark: SparkSession, args: Namespace) -> None:
    """Score the ticks on the topic with the saved models."""
    job = PredictionJob(
        spark,
        args.output,
        _load_models(spark, args),
        args.post_to,
        args.sequence_length,
    )
    _run_streaming_job(job, _stream_messages(spark, args), args)


@_register_command(
    "output", {"view": {"choices": _TOPIC_VIEWS}}, _TOPIC_OPTIONS, _TRIGGER_OPTIONS
)
def follow_topic(spark: SparkSession, args: Namespace) -> None:
    """Maintain a streaming view of metrics, quotes, distinct ticks, candles, sessions or alerts."""
    _run_streaming_job(
        _TOPIC_VIEWS[args.view](spark, args.output), _stream_messages(spark, args), args
    )


@_register_command("posts output", {"view": {"choices": _POST_VIEWS}}, _TRIGGER_OPTIONS)
def follow_posts(spark: SparkSession, args: Namespace) -> None:
    """Maintain the results store, error trend or joined results from a stream of posts."""
    stream = _stream_posts(spark, args, any_order=args.view != "pairs")
    _run_streaming_job(_POST_VIEWS[args.view](spark, args.output), stream, args)


@_register_command("posts output", _WINDOW_OPTIONS, _TRIGGER_OPTIONS)
def live_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Ingest posts into the results store and refresh the dashboard from it every 60 seconds."""
    job = LiveDashboard(spark, args.output, windows=_parse_windows(args))
    _run_streaming_job(job, _stream_posts(spark, args, any_order=True), args)


@_register_command("store", {"--symbol": {"default": DEFAULT_SYMBOL}}, _WINDOW_OPTIONS)
def show_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Show a symbol's metric cards and latest chart points as of the last refresh."""
    view = LiveDashboard(spark, args.store, windows=_parse_windows(args)).view(
        args.symbol
    )
    view.cards.show(truncate=False)
    view.charts.orderBy("ts", "post_id", ascending=False).show()


@_register_command(
    "models output",
    _TOPIC_OPTIONS,
    _WINDOW_OPTIONS,
    _SEQUENCE_LENGTH_OPTIONS,
    _TRIGGER_OPTIONS,
)
def consume(spark: SparkSession, args: Namespace) -> None:
    """Run the indicator and prediction jobs on a topic, feeding a shared store and dashboard."""
    _run_stages(_build_system(spark, args, _get_source_topic(args)), None, args)


@_register_command(
    "responses models output",
    _WINDOW_OPTIONS,
    _SEQUENCE_LENGTH_OPTIONS,
    _TRIGGER_OPTIONS,
)
def system(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline on recorded responses; with --once, show the dashboard metrics."""
    _run_stages(_build_system(spark, args), _stream_responses(spark, args), args)


@_register_command(
    "symbols models output",
    _FEED_OPTIONS,
    _KEY_OPTIONS,
    _POLL_OPTIONS,
    _WINDOW_OPTIONS,
    _SEQUENCE_LENGTH_OPTIONS,
)
def live_system(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline, from feed polling to the dashboard, until interrupted."""
    market_system = _build_system(spark, args)
    market_system.run(
        _build_poller(spark, args, market_system.topic, f"{args.output}/log")
    )


@_register_command("snapshots output")
def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write the metric cards and price axis bounds for each fetched snapshot."""
    snapshots = read_table_or_parquet(spark, args.snapshots, schemas.STORE_SNAPSHOTS)
    charts.refresh_dashboard(ensure_parallelism(snapshots), args.output)


@_register_command("ticks output", _WINDOW_OPTIONS)
def backfill_indicators(spark: SparkSession, args: Namespace) -> None:
    """Backfill indicators for every archived tick."""
    backfills.backfill_indicators(
        _read_ticks(spark, args), args.output, _parse_windows(args)
    )


@_register_command("ticks models output", _SEQUENCE_LENGTH_OPTIONS)
def backfill_predictions(spark: SparkSession, args: Namespace) -> None:
    """Backfill predictions for every archived tick whose symbol has a model."""
    ticks = _read_ticks(spark, args)
    models = _load_models(spark, args)
    backfills.backfill_predictions(ticks, models, args.output, args.sequence_length)


@_register_command(
    "ticks output",
    {"--day": {"required": True, "type": date.fromisoformat}},
    _WINDOW_OPTIONS,
)
def extend_history(spark: SparkSession, args: Namespace) -> None:
    """Extend the daily indicator history up to the given day."""
    IndicatorHistory(spark, args.output, _parse_windows(args)).advance_to(
        args.day, _read_ticks(spark, args)
    )


@_register_command(
    "output",
    {"--ticks": {"help": "the archive that the job continued"}},
    _WINDOW_OPTIONS,
)
def repair(spark: SparkSession, args: Namespace) -> None:
    """Reprocess a stopped indicator job's late ticks in event-time order."""
    warmup_ticks = _read_ticks(spark, args) if args.ticks else None
    IndicatorJob(spark, args.output, _parse_windows(args)).repair(warmup_ticks)


@_register_command("output", _TOPIC_OPTIONS)
def screen_topic(spark: SparkSession, args: Namespace) -> None:
    """Validate the topic's messages and route them to a tick table or a quarantine table."""
    archive.screen_topic(args.topic.read(spark), args.output)


@_register_command("dump output")
def load_dump(spark: SparkSession, args: Namespace) -> None:
    """Build a tick table from JSON-lines dumps of the topic."""
    archive.load_dump(spark, args.dump, args.output)


@_register_command("ticks", _TOPIC_OPTIONS, _KEY_OPTIONS)
def republish(spark: SparkSession, args: Namespace) -> None:
    """Publish the archive to a topic."""
    archive.republish(_read_ticks(spark, args), args.topic, args.key)


@_register_command(
    "table", _TOPIC_OPTIONS, {"--ticks": {"help": "archived ticks to merge first"}}
)
def merge_archive(spark: SparkSession, args: Namespace) -> None:
    """Upsert the topic's ticks into an archive table keyed by symbol and timestamp."""
    target = archive.TickArchive(spark, args.table)
    if args.ticks:
        target.merge_ticks(_read_ticks(spark, args))
    target.merge_messages(args.topic.read(spark))


@_register_command("posts table")
def upsert_charts(spark: SparkSession, args: Namespace) -> None:
    """Upsert posted records into the chart table, keeping one row per symbol and second."""
    records = result_records(
        ensure_parallelism(
            read_table_or_parquet(spark, args.posts, schemas.RESULT_POSTS)
        )
    )
    charts.ChartTable(spark, args.table).load(records)


@_register_command(
    "posts", {"--post-to": {**_POST_TO_OPTIONS["--post-to"], "required": True}}
)
def deliver(spark: SparkSession, args: Namespace) -> None:
    """Resend stored records to an endpoint and show a delivery summary."""
    records = result_records(
        ensure_parallelism(
            read_table_or_parquet(spark, args.posts, schemas.RESULT_POSTS)
        )
    )
    post_records(serialize_records(records), args.post_to, by=["kind"]).show()


@_register_command("ticks output")
def train_models(spark: SparkSession, args: Namespace) -> None:
    """Train and save a next-close model per symbol, and show the loss on held-out ticks."""
    scored = evaluate_price_models(
        filter_valid_ticks(_read_ticks(spark, args)), args.output
    )
    losses = scored.agg(held_out_loss("predicted_close"), held_out_loss("close"))
    losses.toDF("model_loss", "naive_loss").show()


@_register_command("table")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a result table and print the directories it no longer references."""
    table = Table(spark, args.table)
    table.compact()
    print(*table.unused_folders(), sep="\n")


@_register_command(
    "data",
    {
        "name": {
            "choices": discover_queries(),
            "metavar": "NAME",
            "help": "one of: %(choices)s",
        }
    },
    {
        "--output": {
            "help": "a new folder for the result; without it the first rows are shown"
        }
    },
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a directory of input tables."""
    result = discover_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Market tick analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _commands.items():
        help_text = handler.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for flag, settings in options.items():
            subparser.add_argument(flag, **settings)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    spark = (
        SparkSession.getActiveSession() or session_builder(args.command).getOrCreate()
    )
    handler, _ = _commands[args.command]
    handler(spark, args)
