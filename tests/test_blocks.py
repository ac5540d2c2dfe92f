"""Tests that splitting series into blocks preserves results and bounds block size."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tickloom.operators.blocks import MAX_SERIES_ROWS, split
from tickloom.operators.cuts import BLOCK
from tickloom.operators.skew import lookup_join, top_k_per_group
from tickloom.session import settings


def full_series_window():
    return Window.partitionBy("symbol").orderBy("ts", "seq")


@pytest.fixture
def rows(spark):
    """Build skewed data with a hot key, a hot null key, many short series and duplicate timestamps."""
    symbol = "CASE id % 3 WHEN 0 THEN 'HOT' WHEN 1 THEN NULL ELSE string(id % 200) END AS symbol"
    ts = "timestamp_seconds(hash(id) % 40) AS ts"
    value = "nullif(hash(-id) % 9, 0) AS value"
    return spark.range(1500).selectExpr("id AS seq", symbol, ts, value)


@pytest.mark.parametrize("before, after", [(1, 0), (0, 1), (7, 3), (60, 45)])
def test_lag_and_lead_cross_block_boundaries(rows, as_if_large, before, after):
    def build_lag_lead_columns(window):
        return {
            "back": F.lag("seq", before).over(window),
            "on": F.lead("seq", after).over(window),
        }

    blocks = split(
        rows.union(rows.where("value > 3")), before=before, after=after
    ).distinct()
    assert blocks.cuts
    actual = blocks.with_columns(build_lag_lead_columns(blocks.window)).own_rows()
    assert_same_rows(
        actual, rows.withColumns(build_lag_lead_columns(full_series_window()))
    )


@pytest.mark.parametrize("pinned", [False, True])
def test_running_aggregates_cover_full_series(rows, as_if_large, pinned):
    value = F.col("value")
    actual = split(rows).running(
        {"total": (F.sum, value), "low": (F.min, value)},
        {"high": (F.max, value)},
        pinned,
    )
    expected = {
        "total": F.sum(value).over(full_series_window()),
        "low": F.min(value).over(full_series_window()),
        "high": F.max(value).over(
            full_series_window().rowsBetween(0, Window.unboundedFollowing)
        ),
    }
    assert_same_rows(actual.own_rows(), rows.withColumns(expected))


def test_overlap_rows_are_numbered_once(rows, as_if_large):
    actual = split(rows, before=9, after=4).numbered("number").own_rows()
    assert_same_rows(
        actual, rows.withColumn("number", F.row_number().over(full_series_window()))
    )


@pytest.mark.parametrize(
    "seq, seconds",
    [
        pytest.param("id", "id", id="steady"),
        pytest.param("id", "if(id % 3 = 0, 5, id)", id="stuck clock"),
        pytest.param("if(id % 3 = 0, 5, id)", "seq", id="crowd of copies"),
        pytest.param("id * 1024", "pow(id / 200, 4)", id="burst"),
    ],
)
def test_block_size_is_bounded(spark, seq, seconds):
    ticks = spark.range(90_000).selectExpr(
        f"{seq} AS seq", f"timestamp_seconds({seconds}) AS ts"
    )
    with settings(spark, {MAX_SERIES_ROWS: 10_000}):
        block_sizes = (
            split(ticks, keys=(), before=26).distinct().rows.groupBy(BLOCK).count()
        )
    max_block_rows, total_rows = block_sizes.agg(F.max("count"), F.sum("count")).first()
    assert max_block_rows < 4_000
    assert total_rows < 90_000 * 1.1


@pytest.mark.parametrize("longest", [1_000, 100_000])
def test_preserves_duplicates_until_distinct_at_any_size(spark, longest):
    ticks = spark.range(9_000).selectExpr(
        "if(id % 3 = 0, 5, id) AS seq", "timestamp(seq) AS ts"
    )
    with settings(spark, {MAX_SERIES_ROWS: longest}):
        blocks = split(ticks, keys=(), before=2)
    assert (blocks.own_rows().count(), blocks.distinct().own_rows().count()) == (
        9_000,
        6_000,
    )
    assert not blocks.cuts or blocks.cuts.thinned.count() < 7_000


def test_blocks_are_evenly_distributed_across_partitions(spark):
    ticks = spark.range(400_000).selectExpr("id AS seq", "timestamp_seconds(id) AS ts")
    partitioned = (
        split(ticks, keys=()).with_columns({"task": F.spark_partition_id()}).rows
    )
    block_counts = [
        count
        for _, count in partitioned.groupBy("task")
        .agg(F.count_distinct(BLOCK))
        .collect()
    ]
    assert len(block_counts) > 2
    assert max(block_counts) - min(block_counts) <= 1


def test_block_count_is_capped_to_limit_broadcast_size(rows, as_if_large, monkeypatch):
    monkeypatch.setattr("tickloom.operators.cuts._MAX_BOUNDARIES", 60)
    blocks = split(rows, before=2)
    assert 1 < blocks.rows.agg(F.max(BLOCK)).first()[0] <= 21
    assert_same_rows(blocks.own_rows(), rows)


def test_short_series_are_not_split(rows):
    assert not split(rows, before=5).cuts


def test_lookup_join_broadcasts_only_small_tables(rows, request, capsys):
    symbol_counts = rows.groupBy("symbol").count()
    lookup_join(rows, symbol_counts, ["symbol"]).explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    request.getfixturevalue("as_if_large")
    lookup_join(rows, symbol_counts, ["symbol"]).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_top_k_per_group_above_window_group_limit_threshold(spark, rows):
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": 2}):
        actual = top_k_per_group(rows, ["symbol"], [F.col("ts"), F.col("seq")], 3)
    expected = rows.withColumn(
        "place", F.row_number().over(full_series_window())
    ).where("place <= 3")
    assert_same_rows(actual, expected)
