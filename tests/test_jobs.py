"""Tests that batch jobs are idempotent, including when rerun after a partial failure."""

from datetime import date

import pytest
from pyspark import TaskContext

from tests.support import (
    assert_same_rows,
    failing_commit,
    load_expected_sql,
    collect_rows,
    run_sql,
)
from tickloom.functions.times import utc_day
from tickloom.jobs.archive import (
    TickArchive,
    load_dump,
    build_load_report,
    screen_topic,
)
from tickloom.jobs.backfills import backfill_indicators, backfill_predictions
from tickloom.jobs.charts import ChartTable
from tickloom.jobs.history import IndicatorHistory
from tickloom.operators.indicators import Windows, technical_indicators
from tickloom.operators.models import PriceModels
from tickloom.operators.records import result_records
from tickloom.operators.ticks import filter_valid_ticks
from tickloom.plans.indicators import indicator_daily_increment
from tickloom.sources.inputs import Inputs
from tickloom.sources.tables import Table
from tickloom.streaming.consumers import IndicatorJob


@pytest.fixture
def inputs(spark, odd_folder):
    return Inputs(spark, odd_folder)


@pytest.fixture
def expected(odd_folder):
    return lambda query: run_sql(load_expected_sql(query), odd_folder)


@pytest.fixture
def distinct_ticks(odd_tables):
    return len({tick["seq"] for tick in odd_tables["ticks"]})


def test_indicator_backfill_is_idempotent(inputs, expected, distinct_ticks, tmp_path):
    for _ in range(2):
        backfill = backfill_indicators(inputs.table("ticks"), str(tmp_path))
    stored_df = Table(inputs.spark, f"{tmp_path}/indicators").read()
    assert_same_rows(stored_df.drop("day"), expected("indicator_backfill"))
    assert 0 < backfill.left_out == distinct_ticks - stored_df.count()


def test_failed_write_tasks_leave_no_partial_output(spark, inputs, expected, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor was lost")

    indicators_df = technical_indicators(filter_valid_ticks(inputs.table("ticks")))
    table = Table(
        spark, str(tmp_path), indicators_df.schema.toDDL(), day_of="ts", in_series=True
    )
    table.replace(indicators_df.mapInArrow(fail_first_attempt, indicators_df.schema))
    expected_rows = expected("technical_indicators")
    assert_same_rows(table.read().select(*expected_rows[0]), expected_rows)


def test_prediction_backfill_is_idempotent(inputs, expected, distinct_ticks, tmp_path):
    models = PriceModels(inputs.table("price_models"))
    for _ in range(2):
        backfill = backfill_predictions(inputs.table("ticks"), models, str(tmp_path))
    stored_df = Table(inputs.spark, str(tmp_path)).read()
    assert_same_rows(stored_df.drop("day"), expected("prediction_backfill"))
    assert 0 < backfill.left_out == distinct_ticks - stored_df.count()


def test_history_updates_incrementally_from_daily_ticks(
    spark, inputs, expected, tmp_path
):
    ticks = inputs.table("ticks")
    first_day = date(2024, 3, 9)
    second_day = date(2024, 3, 10)
    second_day_ticks = ticks.where(utc_day("ts") == second_day)

    def open_history():
        return IndicatorHistory(spark, str(tmp_path))

    open_history().advance_to(first_day, ticks)
    first_day_files = open_history().indicators.read().inputFiles()
    interrupted_history = open_history()
    with failing_commit(interrupted_history.tails):
        interrupted_history.advance_to(
            second_day, second_day_ticks.where("seq % 2 = 0")
        )
    for _ in range(2):
        open_history().advance_to(second_day, second_day_ticks)
    assert open_history().indicators.read([first_day]).inputFiles() == first_day_files
    expected_rows = expected("technical_indicators")
    assert_same_rows(
        open_history().indicators.read().select(*expected_rows[0]), expected_rows
    )


@pytest.mark.parametrize("job", [IndicatorHistory, IndicatorJob])
def test_rejects_resuming_with_different_window_sizes(spark, tmp_path, job):
    for _ in range(2):
        job(spark, str(tmp_path), Windows(rsi=9))
    with pytest.raises(ValueError, match="other window sizes.*rsi=9"):
        job(spark, str(tmp_path))


def test_archive_merge_is_idempotent_after_failed_commit(
    spark, inputs, expected, tmp_path
):
    path = str(tmp_path / "archive")
    messages = inputs.table("tick_messages")
    TickArchive(spark, path).merge_ticks(inputs.table("ticks"))
    interrupted_archive = TickArchive(spark, path)
    with failing_commit(interrupted_archive.table):
        interrupted_archive.merge_messages(messages)
    for _ in range(2):
        TickArchive(spark, path).merge_messages(messages)
    expected_rows = expected("tick_archive_merge")
    assert {row["action"] for row in expected_rows} == {"kept", "inserted", "updated"}
    assert_same_rows(TickArchive(spark, path).read(), expected_rows)


def test_chart_upsert_handles_out_of_order_loads_and_retries(
    spark, inputs, expected, tmp_path
):
    path = str(tmp_path / "charts")
    records = result_records(inputs.table("result_posts"))
    early_batch = records.where("post_id < 3000")
    late_batch = records.where("post_id >= 3000")
    ChartTable(spark, path).load(late_batch)
    interrupted_charts = ChartTable(spark, path)
    with failing_commit(interrupted_charts.table):
        interrupted_charts.load(early_batch)
    for batch in (early_batch, early_batch):
        ChartTable(spark, path).load(batch)
    assert_same_rows(ChartTable(spark, path).read(), expected("results_upsert"))


def test_every_message_is_either_accepted_or_quarantined(inputs, odd_tables, tmp_path):
    ticks, quarantine = screen_topic(inputs.table("tick_messages"), str(tmp_path))
    payloads = {
        row["msg_offset"]: row["msg_value"] for row in odd_tables["tick_messages"]
    }
    for tick in collect_rows(ticks.read()):
        del payloads[tick["seq"]]
    assert {
        row["msg_offset"]: row["msg_value"] for row in collect_rows(quarantine.read())
    } == payloads


def test_load_dump_ingests_valid_lines_and_quarantines_invalid_lines(spark, tmp_path):
    # The lines are synthetic; the invalid ones are deliberately corrupted.
    valid = b'{"symbol": "A", "close": "2", "timestamp": 86399.5}'
    invalid = [valid[:20], b"\xff\xfe ping", valid.replace(b'"2"', b'"n/a"')]
    dump_dir = tmp_path / "dump"
    dump_dir.mkdir()
    (dump_dir / "one.jsonl").write_bytes(
        b"\n".join([invalid[0], valid, b"", b"  ", invalid[1]])
    )
    (dump_dir / "two.jsonl").write_bytes(
        b"\r\n".join([valid, invalid[2], valid.replace(b"399", b"400")])
    )
    for _ in range(2):
        ticks, quarantine = load_dump(spark, str(dump_dir), str(tmp_path))
    report_rows = sorted(
        build_load_report(ticks).select("day", "ticks", "incomplete").collect()
    )
    assert report_rows == [(date(1970, 1, 1), 2, 2), (date(1970, 1, 2), 1, 1)]
    assert [row["line"] for row in collect_rows(quarantine.read(), "line")] == sorted(
        invalid
    )


def test_load_dump_replaces_only_rows_from_same_source_file(spark, tmp_path):
    template = '{"symbol": "A", "close": %d, "timestamp": %d}\nbroken %d'
    for name, close, seconds in [
        ("a", 1, 0),
        ("b", 2, 0),
        ("c", 3, 200_000),
        ("a", 4, 100_000),
    ]:
        (tmp_path / name).write_text(template % (close, seconds, close))
        ticks, quarantine = load_dump(
            spark, str(tmp_path / name), str(tmp_path / "tables")
        )
    assert [row["close"] for row in collect_rows(ticks.read(), "close")] == [2, 3, 4]
    assert [row["line"][-1:] for row in collect_rows(quarantine.read(), "line")] == [
        b"2",
        b"3",
        b"4",
    ]


def test_daily_increment_handles_dates_beyond_year_9999(spark, tmp_path):
    ts_expr = "timestamp_seconds(1710000000 * if(id = 2, 1000L, 1L)) AS ts"
    ticks = spark.range(3).selectExpr(
        "id AS seq", "'A' AS symbol", ts_expr, "double(id) AS close"
    )
    ticks.write.parquet(f"{tmp_path}/ticks.parquet")
    increment_df = indicator_daily_increment(spark, str(tmp_path))
    assert increment_df.select("seq", "tick_number", "bb_mid").collect() == [(2, 3, 1)]
