"""Offline tests for the HTTP and Kafka connectors. All addresses are placeholders."""

import json
import threading
import time
from collections import defaultdict
from datetime import datetime, timezone
from functools import partial
from unittest import mock

import pytest

from tests.support import at, failing_commit, frame, track_row_reads, collect_rows
from tickloom.jobs.archive import republish
from tickloom.operators.messages import decode_messages, read_responses
from tickloom.operators.quality import fetch_health
from tickloom.operators.records import serialize_records
from tickloom.plans.results import result_union
from tickloom.schemas import (
    INDICATOR_RECORD_FIELDS,
    PREDICTION_RECORD_FIELDS,
    TICK_MESSAGES,
)
from tickloom.session import create_empty_df, settings, shared_folder
from tickloom.sources.http import (
    Endpoint,
    HttpTransport,
    Request,
    Response,
    fetch_quotes,
    post_records,
)
from tickloom.sources.inputs import Inputs
from tickloom.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    in_sending_order,
    open_topic,
    to_kafka,
)
from tickloom.streaming.consumers import IndicatorJob
from tickloom.streaming.producer import Poller

URL = "https://feed.invalid/quote"


@pytest.fixture
def symbols(spark):
    return frame(spark, zip(["A", "BUSY", "DOWN", "₮ "]), "symbol string")


@pytest.fixture
def calls(spark):
    return spark.sparkContext.accumulator(0)


@pytest.fixture
def feed(calls):
    now = at(0)

    def transport(request):
        calls.add(1)
        symbol = request.url.removeprefix(f"{URL}?symbol=")
        if symbol == "DOWN":
            raise ConnectionError
        body = f'{{"symbol": "{symbol}", "lastPrice": "2.5"}}'
        return Response(429 if symbol == "BUSY" else 200, body, now)

    return Endpoint(URL, transport, requests_at_once=3)


def test_fetches_each_symbol_once_and_isolates_failures(symbols, feed, calls, caplog):
    responses = fetch_quotes(symbols, feed)
    rows = collect_rows(responses, "symbol")
    assert [(row["status"], row["fetched_at"], row["ok"]) for row in rows] == [
        (200, at(0), True),
        (429, at(0), False),
        (None, None, False),
        (200, at(0), True),
    ]
    assert responses.count() == calls.value == 4
    assert "2 requests" in caplog.text


def test_posts_each_record_once_with_kind_specific_fields(spark, odd_folder, calls):
    fields_by_kind = {
        "indicator": INDICATOR_RECORD_FIELDS,
        "prediction": PREDICTION_RECORD_FIELDS,
    }

    def validating_transport(request):
        calls.add(1)
        fields_match = (
            tuple(json.loads(request.body)) == fields_by_kind[request.context["kind"]]
        )
        return Response(200 if fields_match else 400)

    records = result_union(spark, odd_folder)
    counts = post_records(
        serialize_records(records), Endpoint(URL, validating_transport), by=["kind"]
    )
    expected = dict(records.groupBy("kind").count().collect())
    for column in ("attempted", "delivered"):
        assert dict(counts.select("kind", column).collect()) == expected
    assert calls.value == sum(expected.values())


def test_poller_publishes_until_stopped(spark, symbols, feed, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    poller = Poller(symbols, feed, topic, f"{tmp_path}/log", pause_seconds=0.05)
    poller_thread = threading.Thread(target=poller.run)
    poller_thread.start()
    while poller_thread.is_alive() and poller.counts["polls"] < 2:
        time.sleep(0.05)
    poller.stop()
    poller_thread.join()
    polls = poller.counts["polls"]
    assert +poller.counts == dict(
        polls=polls, good=2 * polls, refused=polls, unanswered=polls
    )
    ticks = (
        decode_messages(topic.read(spark)).select("symbol", "close", "seq").distinct()
    )
    tick_counts = sorted(ticks.groupBy("symbol", "close").count().collect())
    assert tick_counts == [("A", 2.5, polls), ("₮ ", 2.5, polls)]


def test_poll_fetches_and_parses_each_response_once(
    spark, symbols, feed, calls, tmp_path
):
    parse_count = spark.sparkContext.accumulator(0)

    def read_and_count(responses):
        return read_responses(track_row_reads(responses, parse_count))

    poller = Poller(symbols, feed, FolderTopic(f"{tmp_path}/topic"), f"{tmp_path}/log")
    with mock.patch("tickloom.streaming.producer.read_responses", read_and_count):
        poller.poll()
    assert parse_count.value == calls.value == 4


@pytest.mark.parametrize("interrupted", [False, True])
def test_missing_response_timestamp_defaults_to_poll_end_time(
    spark, tmp_path, interrupted
):
    def transport(request):
        symbol = request.context["symbol"]
        now = datetime.now(timezone.utc) if symbol == "B" else None
        return Response(200, json.dumps({"symbol": symbol}), now)

    schedule = frame(spark, [("A", 1), ("B", 1)], "symbol string, poll_round int")
    topic = FolderTopic(f"{tmp_path}/topic")
    poller = Poller(schedule, Endpoint(URL, transport), topic, f"{tmp_path}/log")
    if interrupted:
        failing_publish = mock.patch.object(
            FolderTopic, "publish_batch", side_effect=OSError
        )
        with failing_publish, pytest.raises(OSError):
            poller.poll()
    poller.poll()
    default_ts, response_ts = (
        row["fetched_at"] for row in collect_rows(poller.log.read(), "symbol")
    )
    published = collect_rows(decode_messages(topic.read(spark), ()), "symbol")
    assert [row["ts"] for row in published] == [default_ts, response_ts]
    assert default_ts >= response_ts


def test_poller_handles_schedule_nulls_duplicates_and_empty_rounds(
    spark, calls, tmp_path, caplog
):
    # All responses, including the malformed ones, are synthetic.
    responses = {
        "A": Response(200, '{"symbol": "A", "lastPrice": "2.5"}'),
        "BUSY": Response(429),
        "CUT": Response(200, '{"symbol": "CU'),
        "DOWN": Response(None),
        "MUTE": Response(200),
    }

    def transport(request):
        calls.add(1)
        return responses[request.context["symbol"]]

    valid_rows = [("A", 1), ("A", 1), ("BUSY", 3), ("CUT", 3), ("DOWN", 3), ("MUTE", 3)]
    schedule = frame(
        spark, [*valid_rows, (None, 9), ("A", None)], "symbol string, poll_round int"
    )
    topic = FolderTopic(f"{tmp_path}/topic")
    poller = Poller(
        schedule, Endpoint(URL, transport), topic, f"{tmp_path}/log", pause_seconds=0
    )
    poller.run()
    assert poller.counts == dict(polls=3, good=2, refused=1, unanswered=1, unreadable=2)
    fetch_log = poller.log.read().where("fetched_at IS NOT NULL")
    assert sorted(fetch_log.select("symbol", "poll_round").collect()) == valid_rows
    assert decode_messages(topic.read(spark)).select("close").collect() == [(2.5,)] * 2
    assert calls.value == len(valid_rows)
    assert caplog.messages == [f"2 requests to {URL} failed"]


@pytest.mark.parametrize("rows", [[], [(None, 1)], [("A", None)]])
def test_schedule_without_valid_rows_triggers_no_polls(
    spark, feed, calls, tmp_path, rows
):
    schedule = frame(spark, rows, "symbol string, poll_round int")
    poller = Poller(schedule, feed, FolderTopic(f"{tmp_path}/topic"), f"{tmp_path}/log")
    poller.run()
    assert poller.rounds_done == poller.counts["polls"] == calls.value == 0


def test_message_offsets_increase_across_poller_restarts(spark, symbols, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    now = at(0)

    def respond_with_fixed_symbol_and_timestamp(request):
        return Response(
            200, json.dumps({"symbol": "A", "lastPrice": request.context["place"]}), now
        )

    def make_poller():
        endpoint = Endpoint(URL, respond_with_fixed_symbol_and_timestamp)
        return Poller(symbols, endpoint, topic, f"{tmp_path}/log", pause_seconds=0)

    interrupted_poller = make_poller()
    with failing_commit(interrupted_poller.log):
        interrupted_poller.poll()
    failing_publish = mock.patch.object(
        FolderTopic, "publish_batch", side_effect=OSError
    )
    with failing_publish, pytest.raises(OSError):
        interrupted_poller.poll()
    make_poller().run(1)
    make_poller().run(1)
    job = IndicatorJob(spark, f"{tmp_path}/job").drain(topic.stream(spark))
    records = collect_rows(job.records.read(), "seq")
    assert [row["close"] for row in records] == [1, 2, 3, 4] * 3
    assert len({row["seq"] for row in records}) == 12
    assert fetch_health(make_poller().log.read()).select("good").collect() == [(3,)] * 4


@pytest.mark.parametrize("key", ["crypto", None])
def test_republish_to_kafka_preserves_arrival_order_per_key(
    spark, odd_folder, monkeypatch, key
):
    ticks = Inputs(spark, odd_folder).table("ticks")
    seqs_by_key = defaultdict(list)
    batches = []

    def capture_batch(messages):
        batches.append(
            messages.selectExpr(
                "msg_key", "seq", "spark_partition_id() AS task"
            ).collect()
        )
        for message in sorted(batches[-1], key=lambda message: -message.task):
            seqs_by_key[message.msg_key].append(message.seq)

    split_into_ranges = partial(in_sending_order, range_messages=300)
    monkeypatch.setattr("tickloom.sources.topics.in_sending_order", split_into_ranges)
    monkeypatch.setattr(KafkaTopic, "publish", staticmethod(capture_batch))
    republish(ticks, KafkaTopic("broker.invalid:9092", "ticks"), key)
    assert all(seqs == sorted(set(seqs)) for seqs in seqs_by_key.values())
    assert (
        sum(map(len, batches)) == ticks.distinct().count() > 2 * max(map(len, batches))
    )


def test_republish_to_folder_writes_from_multiple_tasks(spark, odd_folder, tmp_path):
    ticks = Inputs(spark, odd_folder).table("ticks")
    topic = FolderTopic(f"{tmp_path}/topic")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        republish(ticks, topic)
    published = topic.read(spark)
    assert len(published.inputFiles()) > 1
    expected_offsets = sorted(ticks.distinct().select("seq").collect())
    assert sorted(published.select("msg_offset").collect()) == expected_offsets


def test_http_transport_reuses_session_for_get_and_post():
    with mock.patch("requests.Session") as session_cls:
        session = session_cls.return_value
        transport = HttpTransport(timeout_seconds=3)
        session.get.return_value = mock.Mock(status_code=503, text="down")
        assert transport(Request(URL, None, {}))[:2] == (503, "down")
        transport(Request(URL, '"₮"', {}))
    session_cls.assert_called_once()
    session.get.assert_called_once_with(URL, timeout=3)
    headers = {"Content-Type": "application/json"}
    session.post.assert_called_once_with(
        URL, data='"₮"'.encode(), headers=headers, timeout=3
    )


def test_kafka_conversions_match_connector_schema(spark):
    kafka_df = create_empty_df(
        spark,
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int",
    )
    assert from_kafka(kafka_df).dtypes == create_empty_df(spark, TICK_MESSAGES).dtypes
    messages = frame(
        spark, [(7, "k", "{}")], "seq bigint, msg_key string, msg_value string"
    )
    assert collect_rows(to_kafka(messages)) == [
        {"key": b"k", "value": b"{}", "headers": [{"key": "seq", "value": b"7"}]}
    ]


def test_open_topic_parses_kafka_urls_and_folder_paths():
    kafka = open_topic(
        "kafka://one.invalid:9092,two.invalid:9092/ticks?minPartitions=8"
    )
    assert kafka == KafkaTopic(
        "one.invalid:9092,two.invalid:9092", "ticks", {"minPartitions": "8"}
    )
    assert open_topic("/data/topic") == FolderTopic("/data/topic")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_spark = mock.Mock()
    cluster_spark.sparkContext.master = "yarn"
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_spark)
    cluster_spark.conf.get.return_value = "/shared/"
    assert shared_folder(cluster_spark) == "/shared"
