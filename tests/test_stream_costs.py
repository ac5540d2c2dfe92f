"""What a micro-batch, a refresh or a repair reads and writes follows its own size."""

import json
from functools import partial
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tests.support import at, failing_commit, frame, track_row_reads, make_tick_series
from tickloom.functions.times import DAY
from tickloom.schemas import RESULT_POSTS
from tickloom.session import run_concurrently
from tickloom.sources.http import DRY_RUN
from tickloom.sources.tables import Table
from tickloom.streaming.consumers import IndicatorJob
from tickloom.streaming.dashboard import LiveDashboard
from tickloom.streaming.posts import ErrorTrend, ResultsStore
from tickloom.streaming.views import FeedSessions, MinuteCandles


def messages(spark, ticks, first_offset=0):
    """Make messages of (symbol, seconds, close) that reach the broker at once."""
    rows = [
        (
            offset,
            json.dumps(
                {"symbol": s, "close": c, "timestamp": at(t).timestamp()}
            ).encode(),
            at(t),
        )
        for offset, (s, t, c) in enumerate(ticks, first_offset)
    ]
    return frame(
        spark, rows, "msg_offset bigint, msg_value binary, msg_time timestamp"
    ).coalesce(1)


def posts(spark, ticks, first_id=0):
    """Make posts of predictions for (symbol, seconds or readable time, close)."""
    rows = []
    for post_id, (symbol, time, close) in enumerate(ticks, first_id):
        readable = time if isinstance(time, str) else f"{at(time):%Y-%m-%d %H:%M:%S}"
        record = {"symbol": symbol, "timestamp": readable, "predicted_price": 2 * close}
        rows.append(
            (post_id, at(0), json.dumps(record | {"price": close, "close": close}))
        )
    return frame(spark, rows, RESULT_POSTS).coalesce(1)


def get_scanned_days(table, action):
    with mock.patch.object(table, "_read", wraps=table._read) as reads:
        action()
    return {folder[-5:] for call in reads.call_args_list for folder in call.args[0]}


def test_thirty_batches_write_few_more_rows_than_they_keep(spark, tmp_path):
    def check(make_job, batch_of):
        folder = tmp_path / make_job.__name__
        job = make_job(spark, str(folder))
        for number in range(30):
            ticks = [(symbol, 1200 * (number + 1), 5) for symbol in "ABCD"]
            job.apply(batch_of(spark, ticks, 4 * number), number)
        written = sum(
            pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet")
        )
        kept = job.read()
        assert 120 <= kept.count() <= written <= 3 * kept.count(), folder.name
        assert len(kept.inputFiles()) <= 10, folder.name

    jobs = (MinuteCandles, messages), (FeedSessions, messages), (ErrorTrend, posts)
    run_concurrently(spark, *(partial(check, *job) for job in jobs))


def test_sessions_are_reopened_if_the_brokers_clock_jumps_back(spark, tmp_path):
    job = FeedSessions(spark, str(tmp_path))
    for offset, seconds in enumerate([0, 5000, 30]):
        job.apply(messages(spark, [("A", seconds, 5)], offset), offset)
    assert sorted(job.read().select("ticks").collect()) == [(1,), (2,)]


def test_a_later_batch_may_hold_the_year_1(spark, tmp_path):
    job = ErrorTrend(spark, str(tmp_path))
    for number, time in enumerate([0, "0001-01-01 00:00:00", "0001-01-01 00:00:01"]):
        job.apply(posts(spark, [("A", time, 5)], number), number)
    job.trend.merge_parts()
    assert sorted(job.read().select("predictions").collect()) == [(1,)] * 5 + [(2,)] * 5


def test_a_warm_batch_of_two_ticks_takes_few_jobs(spark, tmp_path):
    job = IndicatorJob(spark, str(tmp_path), store=DRY_RUN)
    context = spark.sparkContext
    job.apply(messages(spark, [("A", 0, 5), ("B", 0, 6)]), 0)
    context.setLocalProperty("spark.jobGroup.id", "warm batch")
    job.apply(messages(spark, [("A", 1, 4), ("B", 1, 7)], 2), 1)
    context.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(context.statusTracker().getJobIdsForGroup("warm batch")) <= 8


def test_a_large_batch_is_read_back_only_for_its_tails_and_late_ticks(spark, tmp_path):
    job = IndicatorJob(spark, str(tmp_path))
    rows_read = spark.sparkContext.accumulator(0)
    read = job.records._read
    with mock.patch.object(
        job.records, "_read", lambda folders: track_row_reads(read(folders), rows_read)
    ):
        job.apply(
            messages(spark, [("A", 1, 5), ("A", 0, 6), ("B", 0, 7)]).repartition(2), 0
        )
    assert not job.small_batch
    assert rows_read.value == 2 * 3


@pytest.mark.parametrize("small", [True, False])
def test_late_and_odd_ticks_are_set_aside_once_across_a_stop(spark, tmp_path, small):
    def apply(job, batch, batch_id):
        job.apply(batch.coalesce(1) if small else batch.repartition(2), batch_id)

    odd = messages(spark, [("A", 0, 4), (None, 2, 5), ("A", 2, None), ("A", 2, 7)])
    interrupted = IndicatorJob(spark, str(tmp_path))
    interrupted.warm_up(make_tick_series(spark, {"A": [5, 6]}))
    with failing_commit(interrupted.tails):
        apply(interrupted, odd.union(odd), 0)
    assert interrupted.small_batch == small
    job = IndicatorJob(spark, str(tmp_path))
    clean = messages(spark, [("A", 3, 8)], 4)
    for batch_id, batch in enumerate([odd.union(odd), clean, messages(spark, [])]):
        apply(job, batch, batch_id)
    assert job.counts == {"quarantined": 4}
    reasons = sorted(job.quarantine.read().select("msg_offset", "reason").collect())
    assert reasons == [(1, "no_symbol")] * 2 + [(2, "bad_close")] * 2
    assert job.unrepaired.read().select("symbol", "seq").collect() == [("A", 0)]
    numbers = sorted(job.records.read().select("seq", "tick_number").collect())
    assert numbers == [(0, None), (3, 3), (4, 4)]


def test_a_repair_reads_from_its_tail_on_and_lets_the_series_go_on(spark, tmp_path):
    job = IndicatorJob(spark, str(tmp_path))
    ticks = [("A", day * DAY + second, 5) for day in range(5) for second in range(30)]
    job.apply(messages(spark, [*ticks, ("A", 3 * DAY + 0.5, 6)]), 0)
    assert get_scanned_days(job.records, job.repair) == {"03-11", "03-12", "03-13"}
    job.apply(messages(spark, [("A", 5 * DAY, 5)], 999), 1)
    assert job.records.read().where("seq = 999").first().tick_number == 152
    assert get_scanned_days(job.records, job.repair) == set()


def test_only_the_first_write_of_the_store_finds_posts_unread(spark, tmp_path):
    job = ResultsStore(spark, str(tmp_path))
    rows_read = spark.sparkContext.accumulator(0)
    read_before, append = [], Table.append

    def note_and_append(*arguments):
        read_before.append(rows_read.value)
        return append(*arguments)

    with mock.patch.object(Table, "append", note_and_append):
        job.process(
            track_row_reads(
                posts(spark, [("A", 0, 5), ("B", 0, 6), (None, 0, 7)]), rows_read
            ),
            0,
        )
    assert (read_before, rows_read.value) == ([0, 3], 3)


@pytest.mark.parametrize("fail_at", ["records", "quarantine"])
def test_the_store_keeps_odd_and_repeated_posts_across_a_stop(spark, tmp_path, fail_at):
    # These broken posts are made up for the test.
    broken = [
        (1, at(0), None),
        (2, at(0), ""),
        (3, at(0), '{"symbol": "A'),
        (3, at(0), "{}"),
    ]
    record = posts(spark, [("A", 0, 5)])
    batch = record.union(record).union(frame(spark, broken, RESULT_POSTS)).coalesce(1)
    interrupted = ResultsStore(spark, str(tmp_path))
    with failing_commit(getattr(interrupted, fail_at)):
        interrupted.process(batch, 0)
    job = ResultsStore(spark, str(tmp_path))
    job.process(batch, 0)
    job.process(batch.limit(0), 1)
    assert job.records.read().select("post_id", "symbol").collect() == [(0, "A")] * 2
    quarantined = sorted(job.quarantine.read().select("post_id", "body").collect())
    assert quarantined == [(post_id, body) for post_id, _, body in broken]


def test_a_refresh_leaves_settled_days_alone(spark, tmp_path):
    job = LiveDashboard(spark, str(tmp_path))
    job.apply(posts(spark, [("A", day * DAY, 4) for day in range(4)]), 0)
    late = posts(spark, [("A", 2 * DAY + 1, 9)], 10)
    assert get_scanned_days(job.records, lambda: job.apply(late, 1)) == {
        "03-11",
        "03-12",
    }
    cards, charts = job.view("A")
    assert cards.select("highest_card", "axis_high").collect() == [
        ("Highest Price: $9.00", 28)
    ]
    assert [row.rsi for row in charts.orderBy("ts").collect()] == [None] * 4 + [50]
