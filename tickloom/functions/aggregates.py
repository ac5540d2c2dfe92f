"""Aggregates over ordered ticks. All use map-side aggregation to limit skew from hot symbols."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.market import AXIS_MARGIN, change_direction, percent_change
from tickloom.functions.numbers import to_column

TIME_ORDER = ("ts", "seq")

_POINT_TYPE = "struct<ts timestamp, seq bigint, value double>"
PARTIAL_METRICS_SCHEMA = f"first {_POINT_TYPE}, last {_POINT_TYPE}, reported {_POINT_TYPE}, low double, high double"


def earliest(value: Column | str, order_by: Sequence[str] = TIME_ORDER) -> Column:
    """Return the value from the group's first row."""
    return F.min_by(value, F.struct(*order_by))


def latest(value: Column | str, order_by: Sequence[str] = TIME_ORDER) -> Column:
    """Return the value from the group's last row, even if it is null."""
    return F.max_by(value, F.struct(*order_by))


def latest_non_null(
    value: Column | str, order_by: Sequence[str] = TIME_ORDER
) -> Column:
    """Return the group's last non-null value."""
    return F.max_by(value, F.when(to_column(value).isNotNull(), F.struct(*order_by)))


def price_metrics(order_by: Sequence[str] = TIME_ORDER) -> list[Column]:
    """Return the dashboard metrics: price change, direction, lowest and highest price, and volume.

    Each quote reports trailing 24-hour volume, so use the latest value rather than a sum.
    """
    change = percent_change(earliest("price", order_by), latest("price", order_by))
    return [
        change.alias("price_change_pct"),
        change_direction(change).alias("direction"),
        F.min("price").alias("lowest_price"),
        F.max("price").alias("highest_price"),
        latest_non_null("volume", order_by).alias("volume"),
    ]


def partial_price_metrics() -> list[Column]:
    """Return partial aggregates matching ``PARTIAL_METRICS_SCHEMA`` for ``merge_price_metrics``."""
    price_point = F.struct(*TIME_ORDER, F.col("price").alias("value"))
    volume_point = F.when(
        F.isnotnull("volume"), F.struct(*TIME_ORDER, F.col("volume").alias("value"))
    )
    return [
        F.min(price_point).alias("first"),
        F.max(price_point).alias("last"),
        F.max(volume_point).alias("reported"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    ]


def merge_price_metrics() -> list[Column]:
    """Merge ``PARTIAL_METRICS_SCHEMA`` rows into the ``price_metrics`` of the underlying ticks."""
    change = percent_change(F.min("first")["value"], F.max("last")["value"])
    return [
        change.alias("price_change_pct"),
        change_direction(change).alias("direction"),
        F.min("low").alias("lowest_price"),
        F.max("high").alias("highest_price"),
        F.max("reported")["value"].alias("volume"),
    ]


def price_axis() -> list[Column]:
    """Return axis bounds that cover both ``price`` and ``predicted_price``."""
    return [
        (F.min(F.least("price", "predicted_price")) - AXIS_MARGIN).alias("axis_low"),
        (F.max(F.greatest("price", "predicted_price")) + AXIS_MARGIN).alias(
            "axis_high"
        ),
    ]


def error_summary(error: Column | str = "error_pct") -> list[Column]:
    """Return the mean and maximum percentage error."""
    return [F.avg(error).alias("mean_error_pct"), F.max(error).alias("max_error_pct")]


def quantiles(value: Column | str, **probabilities: float) -> list[Column]:
    """Estimate named quantiles from a single sketch, with at most 0.01% rank error."""
    estimates = F.percentile_approx(value, list(probabilities.values()), 10_000)
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]
