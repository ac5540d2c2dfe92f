"""Tests that streaming output matches batch output regardless of batch boundaries and restarts."""

import itertools
import json
import uuid
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from operator import attrgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    failing_commit,
    frame,
    load_expected_sql,
    collect_rows,
    run_sql,
)
from tickloom.operators.models import PriceModels
from tickloom.operators.records import enriched_results, reconcile
from tickloom.plans.shared_sql import (
    CLOSES,
    DECODED_MESSAGES,
    INDICATOR_COLUMNS,
    TOPIC_TICKS,
    with_indicators,
)
from tickloom.schemas import INDICATOR_RECORD_FIELDS, PREDICTION_RECORD_FIELDS
from tickloom.sources.files import stream_files
from tickloom.sources.http import Endpoint, Response
from tickloom.sources.inputs import TABLE_SCHEMAS, Inputs
from tickloom.sources.topics import FolderTopic
from tickloom.streaming import posts, views
from tickloom.streaming.consumers import IndicatorJob, PredictionJob, RsiAlerts
from tickloom.streaming.dashboard import LiveDashboard
from tickloom.streaming.producer import Poller, Publisher, Rekeyer
from tickloom.streaming.system import MarketSystem


class StreamReplay:
    """Replay a synthetic table in chunks, running a new job instance after each chunk."""

    def __init__(self, spark, tables, folder, work_dir):
        self.spark = spark
        self.tables = tables
        self.folder = folder
        self.inbox = work_dir / "inbox"
        self.output = str(work_dir / "job")
        self.inbox.mkdir()

    def arrivals(self, table_name, shares=(0.04, 0.45)):
        rows = self.tables[table_name]
        schema = TABLE_SCHEMAS[table_name]
        for start, end in itertools.pairwise(
            int(fraction * len(rows)) for fraction in (0, *shares, 1)
        ):
            pq.write_table(
                make_arrow_table(rows[start:end], schema),
                self.inbox / f"{start}.parquet",
            )
            yield stream_files(self.spark, str(self.inbox), schema)

    def run(self, table_name, make_job, fail_at):
        """Replay all chunks and return the last job instance.

        The first attempt at the second chunk fails while committing the ``fail_at`` table.
        """
        for chunk_index, stream in enumerate(self.arrivals(table_name)):
            if chunk_index == 1:
                failing_job = make_job(self.spark, self.output)
                with failing_commit(attrgetter(fail_at)(failing_job)):
                    failing_job.drain(stream)
            job = make_job(self.spark, self.output).drain(stream)
        return job

    def check(self, result_df, query_name):
        expected = run_sql(load_expected_sql(query_name), self.folder)
        assert_same_rows(result_df.select(*expected[0]), expected)

    def count(self, sql):
        return len(run_sql(sql, self.folder))


@pytest.fixture
def replay(spark, odd_tables, odd_folder, tmp_path):
    return StreamReplay(spark, odd_tables, odd_folder, tmp_path)


@pytest.fixture(scope="module")
def models(spark, odd_folder):
    return PriceModels(Inputs(spark, odd_folder).table("price_models"))


@pytest.fixture(scope="module")
def resumed(spark, odd_tables, odd_folder, models, tmp_path_factory):
    """Yield a function that returns the named job after a replay with restarts and a failure.

    The replays run concurrently because they spend most of their time waiting.
    """
    scenarios = {
        "indicators, records": ("tick_messages", IndicatorJob, "records"),
        "indicators, tails": ("tick_messages", IndicatorJob, "tails"),
        "system": (
            "ticker_responses",
            partial(MarketSystem, models=models),
            "indicators.tails",
        ),
        "dashboard": ("result_posts", LiveDashboard, "cards"),
        "rekeyer": (
            "tick_messages",
            lambda _, path: Rekeyer(spark, path, FolderTopic(f"{path}/to")),
            "sent",
        ),
        "alerts": ("tick_messages", RsiAlerts, "tails"),
        "metrics": ("tick_messages", views.LiveMetrics, "metrics"),
        "quotes": ("tick_messages", views.LatestQuotes, "quotes"),
        "distinct": ("tick_messages", views.DistinctTicks, "ticks"),
        "candles": ("tick_messages", views.MinuteCandles, "too_late"),
        "sessions": ("tick_messages", views.FeedSessions, "sessions"),
        "store": ("result_posts", posts.ResultsStore, "quarantine"),
        "trend": ("result_posts", posts.ErrorTrend, "trend"),
        "join": ("result_posts", posts.ResultJoin, "waiting"),
    }
    with ThreadPoolExecutor(5) as pool:
        futures = {}
        for name, scenario in scenarios.items():
            replay = StreamReplay(
                spark, odd_tables, odd_folder, tmp_path_factory.mktemp("replay")
            )
            futures[name] = pool.submit(replay.run, *scenario)
        yield lambda name: futures[name].result()
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def store(tmp_path):
    """Return a fake endpoint that saves every request body to disk and fails for two symbols."""

    def transport(request):
        Path(request.url, f"{uuid.uuid4().hex}.json").write_bytes(request.body.encode())
        symbol = json.loads(request.body)["symbol"]
        if symbol == "ZERO":
            raise TimeoutError
        return Response(500 if symbol == "FLAT" else 200)

    return Endpoint(str(tmp_path), transport)


def read_posted_records(store):
    return [json.loads(path.read_bytes()) for path in Path(store.url).glob("*.json")]


def test_publisher(spark, replay, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    job = Publisher(spark, replay.output, topic, key="ticks")
    for stream in replay.arrivals("ticker_responses"):
        job.drain(stream)
    expected = run_sql(load_expected_sql("ticker_publish_stream"), replay.folder)
    published = topic.read(spark).select("msg_offset", "msg_key").collect()
    assert sorted(published) == sorted(
        (row["request_id"], b"ticks") for row in expected
    )
    health = run_sql(load_expected_sql("fetch_health"), replay.folder)
    outcomes = ("good", "refused", "unanswered", "unreadable")
    assert job.counts == {name: sum(row[name] for row in health) for name in outcomes}


@pytest.mark.parametrize("fail_at", ["records", "tails"])
def test_indicator_job(replay, resumed, fail_at):
    job = resumed(f"indicators, {fail_at}")
    replay.check(job.records.read(), "indicator_stream")
    payloads = {
        row["msg_offset"]: row["msg_value"] for row in replay.tables["tick_messages"]
    }
    quarantined = collect_rows(job.quarantine.read())
    assert all(row["msg_value"] == payloads[row["msg_offset"]] for row in quarantined)
    assert len(quarantined) + job.records.read().count() == len(payloads)


def test_indicator_job_posts_every_record_and_counts_failures(spark, replay, store):
    (stream,) = replay.arrivals("tick_messages", shares=())
    job = IndicatorJob(spark, replay.output, store=store).drain(stream)
    records = job.records.read()
    assert_same_rows(
        read_posted_records(store), records.select(*INDICATOR_RECORD_FIELDS)
    )
    assert job.counts["refused"] == records.where("symbol = 'FLAT'").count() > 0
    assert job.counts["raised"] == records.where("symbol = 'ZERO'").count() > 0


def test_warm_start_applies_the_archive_once(spark, replay):
    for stream in replay.arrivals("tick_messages", shares=[0.3]):
        job = IndicatorJob(spark, replay.output)
        job.warm_up(Inputs(spark, replay.folder).table("ticks"))
        job.drain(stream)
    replay.check(job.records.read(), "stream_warm_start")


def test_repairs_between_runs_of_the_indicator_job(spark, replay):
    for stream in replay.arrivals("tick_messages", shares=[0.5]):
        job = IndicatorJob(spark, replay.output).drain(stream)
        live_rsi = job.records.read().selectExpr(
            "seq", "if(repaired, live_rsi, rsi) AS live_rsi"
        )
        job.repair()
    files_before = job.records.read().inputFiles()
    job.repair()
    assert job.records.read().inputFiles() == files_before
    assert_same_rows(job.records.read().select("seq", "live_rsi"), live_rsi)
    sql = f"SELECT * EXCLUDE (live_rsi) FROM ({load_expected_sql('indicator_late_repair')})"
    expected = run_sql(sql, replay.folder)
    repaired = job.records.read().withColumnRenamed("late", "was_late")
    assert_same_rows(repaired.select(*expected[0]), expected)


def test_repair_after_warm_start_uses_archived_ticks(spark, replay):
    archive = Inputs(spark, replay.folder).table("ticks")
    for stream in replay.arrivals("tick_messages", shares=[0.5]):
        job = IndicatorJob(spark, replay.output)
        job.warm_up(archive)
        with pytest.raises(ValueError, match="continue an archive"):
            job.drain(stream).repair()
        job.repair(archive)
    all_ticks_sql = f"""(
        SELECT *, 0 AS sent FROM {CLOSES}
        UNION ALL BY NAME SELECT *, 1 AS sent FROM {TOPIC_TICKS})"""
    indicators_sql = with_indicators(
        all_ticks_sql, "PARTITION BY symbol ORDER BY ts, sent, seq"
    )
    columns = f"seq, close, tick_number, {INDICATOR_COLUMNS}"
    expected = run_sql(
        f"SELECT {columns} FROM {indicators_sql} WHERE sent = 1", replay.folder
    )
    assert_same_rows(job.records.read().select(*expected[0]), expected)


def test_prediction_job(replay, models, store):
    job = replay.run(
        "tick_messages", partial(PredictionJob, models=models, store=store), "records"
    )
    replay.check(job.records.read(), "prediction_stream")
    assert_same_rows(
        read_posted_records(store), job.records.read().select(*PREDICTION_RECORD_FIELDS)
    )


def test_prediction_job_counts_dropped_messages(spark, replay, models):
    (stream,) = replay.arrivals("tick_messages", shares=())
    job = PredictionJob(spark, replay.output, models).drain(stream)
    stored_count = job.records.read().count()
    no_symbol_count = replay.count(f"FROM {DECODED_MESSAGES} WHERE symbol IS NULL")
    unsupported_count = (
        len(replay.tables["tick_messages"]) - stored_count - no_symbol_count
    )
    assert job.counts == {
        "unsupported": unsupported_count,
        "without_symbol": no_symbol_count,
    }


def test_system_end_to_end(replay, resumed):
    system = resumed("system")
    replay.check(system.dashboard(), "feed_to_dashboard")
    assert dict(system.store.records.read().groupBy("job").count().collect()) == {
        "indicator": system.indicators.records.read().count(),
        "prediction": system.predictions.records.read().count(),
    }


def test_reports_run_on_system_results_store(resumed, models):
    records = resumed("system").store.records.read()
    assert enriched_results(records).where("predicted_price IS NOT NULL").count() > 0
    totals_df = reconcile(records, models.table).selectExpr(
        "sum(both_seconds)", "sum(prediction_only_seconds)"
    )
    matched_seconds, prediction_only_seconds = totals_df.first()
    assert matched_seconds > 0 == prediction_only_seconds


def test_poller_driven_system_refreshes_dashboard(spark, models, tmp_path):
    start = at(0)

    def fake_feed(request):
        price = str(10 + request.context["poll_round"])
        quote = {
            "symbol": request.context["symbol"],
            "lastPrice": price,
            "lowPrice": "9",
        }
        return Response(200, json.dumps(quote), start)

    system = MarketSystem(spark, str(tmp_path), models, with_charts=True)
    schedule = frame(
        spark,
        [("BTCUSDT", 1), ("BTCUSDT", 2), ("X", 2)],
        "symbol string, poll_round int",
    )
    poller = Poller(
        schedule,
        Endpoint("", fake_feed),
        system.topic,
        f"{tmp_path}/log",
        pause_seconds=0,
    )
    view = system.run(poller, interval_seconds=0.1).store.view()
    assert view.cards.select("symbol", "change_card").collect() == [
        ("BTCUSDT", "Change: 9.09%")
    ]
    trace_df = system.trace(poller.log.read()).orderBy("seq")
    assert trace_df.selectExpr(
        "symbol", "bb_mid", "predicted_price IS NOT NULL"
    ).collect() == [
        ("BTCUSDT", 11, True),
        ("BTCUSDT", 11.5, True),
        ("X", 12, False),
    ]


def test_live_dashboard(replay, resumed):
    job = resumed("dashboard")
    cards, charts = job.view("NOSUCHUSDT")
    replay.check(charts.join(cards, "symbol", "left"), "live_dashboard")
    assert_same_rows(job.view().charts, charts.where("symbol = 'BTCUSDT'"))


def test_rekeyer(spark, replay, resumed):
    next_offsets, expected = Counter(), []
    for row in run_sql(
        f"SELECT seq, symbol, msg_value FROM {DECODED_MESSAGES} ORDER BY seq",
        replay.folder,
    ):
        key = None if row["symbol"] is None else row["symbol"].encode()
        partition = zlib.crc32(key or b"") % 8
        expected.append(
            (row["seq"], partition, next_offsets[partition], key, row["msg_value"])
        )
        next_offsets[partition] += 1
    messages = resumed("rekeyer").topic.read_as_sent(spark).orderBy("seq")
    columns = "seq", "msg_partition", "msg_offset", "msg_key", "msg_value"
    assert messages.select(*columns).collect() == expected


def test_system_end_to_end_without_restarts(spark, replay, models):
    system = MarketSystem(spark, replay.output, models)
    responses = stream_files(
        spark, str(replay.inbox), TABLE_SCHEMAS["ticker_responses"]
    )
    queries = system.start(responses, interval_seconds=0.2)
    try:
        for _ in replay.arrivals("ticker_responses", shares=[0.5]):
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    replay.check(system.dashboard(), "feed_to_dashboard")


def test_rsi_alerts(replay, resumed):
    job = resumed("alerts")
    replay.check(job.alerts.read(), "stream_rsi_alerts")


def test_live_metrics(replay, resumed):
    job = resumed("metrics")
    replay.check(job.metrics.read(), "stream_metrics_refresh")


def test_latest_quotes(spark, replay, resumed):
    job = resumed("quotes")
    job.process(Inputs(spark, replay.folder).table("tick_messages"), batch_id=99)
    replay.check(job.quotes.read(), "stream_latest_quote")


def test_distinct_ticks(replay, resumed):
    job = resumed("distinct")
    replay.check(job.ticks.read(), "stream_tick_dedup")


def test_minute_candles(replay, resumed):
    job = resumed("candles")
    replay.check(job.read(), "stream_minute_candles")
    late_count = replay.count(f"FROM {TOPIC_TICKS} WHERE lag_seconds > 600")
    assert job.too_late.read().count() == late_count > 0


def test_feed_sessions(replay, resumed):
    job = resumed("sessions")
    replay.check(job.read(), "stream_feed_sessions")


def test_out_of_order_tick_merges_sessions_across_midnight(spark, tmp_path):
    job = views.FeedSessions(spark, str(tmp_path))
    for offset, seconds in enumerate([550, 670, 610]):
        tick = {"symbol": "A", "close": seconds, "timestamp": at(seconds).timestamp()}
        message = offset, json.dumps(tick).encode(), at(700)
        batch = frame(
            spark, [message], "msg_offset bigint, msg_value binary, msg_time timestamp"
        )
        job.process(batch, offset)
    assert job.read().select("ticks", "first_close", "last_close").collect() == [
        (3, 550, 670)
    ]


def test_results_store(replay, resumed):
    job = resumed("store")
    replay.check(job.records.read(), "result_union")
    replay.check(job.inventory(), "results_store_stream")
    stored_ids = {row["post_id"] for row in collect_rows(job.records.read())}
    rejected = [
        post
        for post in replay.tables["result_posts"]
        if post["post_id"] not in stored_ids
    ]
    assert_same_rows(job.quarantine.read(), rejected)


def test_error_trend(replay, resumed):
    job = resumed("trend")
    replay.check(job.read(), "stream_error_trend")


def test_result_join(replay, resumed):
    job = resumed("join")
    replay.check(job.read(), "stream_result_join")
    assert 0 < job.waiting.read().count() < len(replay.tables["result_posts"]) / 5
