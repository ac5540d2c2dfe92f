"""Tick validation and filtering for time series calculations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import finite_or_null, is_finite


def is_valid_tick(value_col: str = "close") -> Column:
    """Check that a tick has a symbol, a timestamp and a finite value. The result is never null."""
    has_required = (
        F.col("symbol").isNotNull()
        & F.col("ts").isNotNull()
        & F.col(value_col).isNotNull()
    )
    return has_required & is_finite(value_col)


def nullify_non_finite(ticks: DataFrame, *numeric_cols: str) -> DataFrame:
    """Select ``seq``, ``symbol``, ``ts`` and ``numeric_cols``, replacing NaN and infinities with null."""
    return ticks.select(
        "seq",
        "symbol",
        "ts",
        *(finite_or_null(name).alias(name) for name in numeric_cols)
    )


def filter_valid_ticks(
    ticks: DataFrame, value_col: str = "close", *extra_cols: str
) -> DataFrame:
    """Keep ticks that have a symbol, a timestamp and a finite ``value_col``.

    Selects only ``seq``, ``symbol``, ``ts``, ``value_col`` and ``extra_cols``. Non-finite values in
    ``extra_cols`` are replaced with null.
    """
    cleaned_cols = (
        finite_or_null(name).alias(name) for name in extra_cols if name != value_col
    )
    return ticks.where(is_valid_tick(value_col)).select(
        "seq", "symbol", "ts", value_col, *cleaned_cols
    )


def filter_positive_ticks(ticks: DataFrame) -> DataFrame:
    """Keep valid ticks with a positive close, which is safe for division and logarithms."""
    return filter_valid_ticks(ticks).where(F.col("close") > 0)
