"""Tests for atomic commits and idempotent batch writes to result tables."""

from datetime import date
from pathlib import Path

import pytest

from tests.support import at, failing_commit, frame
from tickloom.functions.times import DAY, to_epoch_day
from tickloom.sources.tables import Table, read_table_or_parquet

SCHEMA = "key string, ts timestamp, amount bigint"


@pytest.fixture
def rows(spark):
    def make_df(*entries):
        return frame(
            spark,
            [(key, at(day * DAY), amount) for key, day, amount in entries],
            SCHEMA,
        )

    return make_df


@pytest.fixture
def table(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "my table"), SCHEMA, day_of="ts")
    table.replace(rows(("a", 0, 1), ("b", 1, 2), ("c", 1, 3)))
    return table


def stored(table):
    return sorted(
        Table(table.spark, table.path).read().select("key", "amount").collect()
    )


def test_unwritten_table_is_empty(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA, day_of="ts")
    assert not table.exists
    assert (table.read().columns, table.read().count()) == (
        ["key", "ts", "amount", "day"],
        0,
    )
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path))


def test_staged_rows_are_visible_only_after_commit(table, rows):
    rows_before = stored(table)
    commit = table.prepare_replace(rows(("z", 0, 9)), batch_id=0)
    assert stored(table) == rows_before and not table.holds_batch(0)
    commit()
    table.prepare_replace(rows(("again", 0, 9)), batch_id=0)()
    assert stored(table) == [("z", 9)] and table.holds_batch(0)


def test_upsert_rewrites_only_affected_partitions(table, rows):
    unaffected_files = table.read([date(2024, 3, 9)]).inputFiles()
    table.upsert(rows(("b", 1, 20), ("d", 2, 40)), keys=["key"])
    assert stored(table) == [("a", 1), ("b", 20), ("c", 3), ("d", 40)]
    assert (
        unaffected_files
        and table.read([date(2024, 3, 9)]).inputFiles() == unaffected_files
    )


def test_replace_with_empty_input_drops_partition(table, rows):
    table.replace(rows(), [date(2024, 3, 10)])
    assert (stored(table), table.days()) == (
        [("a", 1)],
        [to_epoch_day(date(2024, 3, 9))],
    )


def test_failed_commit_leaves_table_unchanged(table, rows):
    with failing_commit(table):
        table.replace(rows(("z", 0, 9)))
    assert stored(table) == [("a", 1), ("b", 2), ("c", 3)]


def test_append_is_idempotent_per_batch_id(table, rows):
    table.append(rows(("d", 1, 4)), batch_id=5)
    table.compact()
    replayed_df = Table(table.spark, table.path).append(rows(("d", 1, 4)), batch_id=5)
    assert replayed_df.select("key").collect() == [("d",)]
    assert stored(table) == [("a", 1), ("b", 2), ("c", 3), ("d", 4)]
    with pytest.raises(RuntimeError, match="ahead of the stream"):
        table.append(rows(), batch_id=0)


def test_count_last_batch_includes_all_partitions_and_files(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA, day_of="ts", in_series=True)
    assert table.count_last_batch() == 0
    two_day_df = rows(("a", 0, 1), ("b", 1, 2))
    for batch_id, batch in enumerate(
        [two_day_df.union(two_day_df), two_day_df, rows()]
    ):
        table.append(batch, batch_id)
        assert table.count_last_batch() == batch.count()


def test_appends_are_compacted_and_empty_batches_add_no_folders(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    for batch_id in range(20):
        table.append(rows(("a", 0, batch_id)).where("amount % 2 = 0"), batch_id)
    assert stored(table) == [("a", amount) for amount in range(0, 20, 2)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3


def test_replace_fails_on_concurrent_write_conflict(table, rows):
    Table(table.spark, table.path).replace(rows(("d", 0, 4)))
    with pytest.raises(RuntimeError, match="another job"):
        table.replace(rows())
    assert stored(table) == [("d", 4)]


def test_append_succeeds_after_concurrent_upsert(table, rows):
    other_writer = Table(table.spark, table.path)
    table.append(rows(("d", 1, 4)), batch_id=0)
    other_writer.upsert(rows(("b", 1, 20)), keys=["key"])
    table.append(rows(("e", 1, 5)), batch_id=1)
    assert stored(table) == [("a", 1), ("b", 20), ("c", 3), ("d", 4), ("e", 5)]


def test_replaced_folders_are_listed_as_unused_but_not_deleted(table, rows):
    table.replace(rows(("z", 0, 9)))
    unused = table.unused_folders()
    assert [Path(folder).name for folder in unused] == [
        "day=2024-03-09",
        "day=2024-03-10",
    ]
    assert all(Path(folder).is_dir() for folder in unused)


def test_read_table_or_parquet_supports_both_formats(spark, table, tmp_path):
    table.read().write.parquet(f"{tmp_path}/plain")
    dfs = (
        read_table_or_parquet(spark, path, "amount bigint")
        for path in (table.path, f"{tmp_path}/plain")
    )
    assert [sorted(df.collect()) for df in dfs] == [[(1,), (2,), (3,)]] * 2
