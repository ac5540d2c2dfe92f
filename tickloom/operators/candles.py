"""OHLC candles, built from partial aggregates that can be rolled up or merged with new ticks."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.aggregates import latest
from tickloom.functions.times import DAY, HOUR, MINUTE, interval_start

PERIODS = {"minute": MINUTE, "hour": HOUR, "day": DAY}

# A close prefixed with its sort key, so that min and max select the first and last close.
POINT_TYPE = "struct<ts timestamp, seq bigint, close double>"
CANDLE_STATE_SCHEMA = (
    f"first {POINT_TYPE}, last {POINT_TYPE}, high double, low double, ticks bigint"
)


def init_candle_state() -> dict[str, Column]:
    """Return the ``CANDLE_STATE_SCHEMA`` columns for a single tick."""
    point = F.struct("ts", "seq", "close")
    close = F.col("close")
    return {
        "first": point,
        "last": point,
        "high": close,
        "low": close,
        "ticks": F.lit(1),
    }


def merge_candle_states() -> list[Column]:
    """Return order-independent aggregates that merge the ``CANDLE_STATE_SCHEMA`` columns."""
    agg_funcs = {
        "first": F.min,
        "last": F.max,
        "high": F.max,
        "low": F.min,
        "ticks": F.sum,
    }
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def ohlc_columns() -> list[Column | str]:
    """Return ``open``, ``high``, ``low`` and ``close`` from the ``CANDLE_STATE_SCHEMA`` columns."""
    return [
        F.col("first.close").alias("open"),
        "high",
        "low",
        F.col("last.close").alias("close"),
    ]


def aggregate_by_minute(ticks: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the candle state and any extra aggregates per ``symbol`` and ``minute_start``."""
    minute = interval_start("ts", MINUTE).alias("minute_start")
    return (
        ticks.withColumns(init_candle_state())
        .groupBy("symbol", minute)
        .agg(*merge_candle_states(), *extra_aggs)
    )


def minute_closes(ticks: DataFrame) -> DataFrame:
    """Return each symbol's last close for every minute that has a tick."""
    minute = interval_start("ts", MINUTE).alias("minute_start")
    return ticks.groupBy("symbol", minute).agg(latest("close").alias("close"))


def price_candles(ticks: DataFrame, periods: Mapping[str, int] = PERIODS) -> DataFrame:
    """Aggregate ticks into minute candles, then roll them up to each ``{name: seconds}`` period."""
    if any(seconds < MINUTE or seconds % MINUTE for seconds in periods.values()):
        raise ValueError("a candle's period must be a whole number of minutes")
    latest_volume = F.expr("max(if(volume IS NULL, NULL, struct(ts, seq, volume)))")
    starts = [
        (F.lit(name), interval_start("minute_start", n)) for name, n in periods.items()
    ]
    exploded_periods = F.explode(
        F.create_map(*(column for entry in starts for column in entry))
    )
    keys = ("symbol", "period", "period_start")
    return (
        aggregate_by_minute(ticks.distinct(), latest_volume.alias("reported"))
        .select("*", exploded_periods.alias("period", "period_start"))
        .groupBy(*keys)
        .agg(*merge_candle_states(), F.max("reported").alias("reported"))
        .select(*keys, *ohlc_columns(), "reported.volume", "ticks")
    )
