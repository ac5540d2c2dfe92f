"""Tests that skew-aware joins match regular joins and distribute hot keys across tasks."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import frame
from tickloom.operators.skew import lookup_join, salted_join
from tickloom.session import settings

SHUFFLE_JOIN_CONF = {
    "spark.sql.shuffle.partitions": 12,
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture
def rows(spark):
    """Return skewed rows: a third with key 0, a third with null keys, the rest with unique keys."""
    return spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


def max_partition_fraction(df):
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, how, busy_keys):
    right = frame(
        spark,
        [(0, "a"), (0, "b"), (4, "c"), (5, "d"), (None, "e")],
        "key int, x string",
    )
    salted = salted_join(rows, right, ["key"], ["id"], how)
    unsalted = rows.join(right, "key", how)
    assert salted.columns == unsalted.columns
    assert Counter(salted.collect()) == Counter(unsalted.collect())


def test_hot_and_null_keys_are_distributed_across_partitions(spark, rows, as_if_large):
    key_counts = rows.groupBy("key").count()
    with settings(spark, SHUFFLE_JOIN_CONF):
        assert max_partition_fraction(rows.join(key_counts, "key", "left")) > 1 / 3
        assert (
            max_partition_fraction(
                salted_join(rows, key_counts, ["key"], ["id"], "left", key_counts)
            )
            < 1 / 8
        )
        assert (
            max_partition_fraction(
                lookup_join(rows, key_counts, ["key"], "left", salt_by=["id"])
            )
            < 1 / 8
        )


def test_salted_join_handles_empty_input(rows):
    key_counts = rows.limit(0).groupBy("key").count()
    assert salted_join(
        rows.limit(0), key_counts, ["key"], ["id"], counts=key_counts
    ).isEmpty()
