"""Chronological train/test split that prevents look-ahead bias."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.blocks import Blocks
from tickloom.operators.skew import lookup_join


def split_train_test(examples: Blocks, min_examples: int = 1) -> DataFrame:
    """Flag the first 80% of each series' examples as ``training``.

    Series with fewer than ``min_examples`` are dropped. The examples are materialized because
    both training and evaluation read them.
    """
    numbered = examples.numbered("_number", pinned=True).own_rows()
    totals = numbered.groupBy(*examples.keys).agg(F.count("*").alias("_total"))
    with_totals = lookup_join(
        numbered, totals.where(F.col("_total") >= min_examples), examples.keys
    )
    return with_totals.selectExpr(
        "* EXCEPT (_number, _total)", "_number * 5 <= _total * 4 AS training"
    )
