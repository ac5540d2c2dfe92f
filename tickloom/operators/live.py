"""Incremental indicator computation that resumes from a previous run's state.

The only state a series needs is its *tail*: the last few ticks, with their tick numbers and EMAs.
Tails are ordinary rows. They are prepended to the new ticks and processed by the same operators
as a backfill, so a skewed symbol is spread across many tasks here as well.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.aggregates import TIME_ORDER
from tickloom.functions.times import format_utc_timestamp
from tickloom.operators.blocks import BY_SYMBOL, Blocks, split, whole
from tickloom.operators.indicators import (
    DEFAULT_WINDOWS,
    Windows,
    add_indicators,
    add_macd,
)
from tickloom.operators.skew import top_k_per_group
from tickloom.schemas import INDICATOR_FIELDS, TICKS, build_columns_ddl

_STATE_FIELDS = ("tick_number", "ema_short", "ema_long")
_STATE_SCHEMA = "tick_number bigint, ema_short double, ema_long double"
COMPUTED_FIELDS = (*_STATE_FIELDS, *INDICATOR_FIELDS)

TAILS_SCHEMA = f"seq bigint, symbol string, ts timestamp, close double, {_STATE_SCHEMA}"
LIVE_INDICATORS_SCHEMA = (
    f"{TICKS}, timestamp string, {build_columns_ddl(INDICATOR_FIELDS, 'double')}, late boolean, "
    f"{_STATE_SCHEMA}, live_rsi double, repaired boolean"
)

# Sort key that orders tail rows by tick number, ahead of all new ticks.
_SORT_POSITION = "_place"
_NEW_TICK_POSITION = 2**63 - 1


def series_tails(
    rows: DataFrame,
    windows: Windows,
    *prior_tails: DataFrame,
    per: Sequence[Column | str] = BY_SYMBOL,
) -> DataFrame:
    """Return each symbol's latest tail from the numbered rows and any prior tails."""
    candidates = rows.where("tick_number IS NOT NULL")
    candidates = candidates.select("seq", "symbol", "ts", "close", *_STATE_FIELDS)
    for tails in prior_tails:
        candidates = candidates.unionByName(tails)
    latest_rows = top_k_per_group(
        candidates, per, [F.desc("tick_number")], windows.lookback
    )
    return latest_rows.drop("place")


def archive_tails(ticks: DataFrame, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Return the tails that a full run over ``ticks`` would produce."""
    blocks = split(ticks, before=windows.lookback).distinct()
    tails = add_macd(
        blocks.wanting(blocks.among_last(windows.lookback)), windows, numbered=True
    )
    return series_tails(tails.own_rows(), windows)


def continue_indicators(
    ticks: DataFrame,
    tails: DataFrame,
    windows: Windows = DEFAULT_WINDOWS,
    order: Sequence[str] = TIME_ORDER,
) -> DataFrame:
    """Add indicators to ticks that follow the tails in event time."""
    blocks = split(
        _prepend_tails(tails, ticks),
        BY_SYMBOL,
        (_SORT_POSITION, *order),
        windows.lookback,
    )
    return _select_new_rows(add_indicators(blocks, windows, resumed=True))


def mark_late(blocks: Blocks) -> Blocks:
    """Flag a tick as ``late`` if a preceding one has a later timestamp; expects arrival order."""
    with_max_ts = blocks.running({"_newest": (F.max, F.col("ts"))})
    return with_max_ts.with_columns({"late": F.expr("ts < _newest")}).drop("_newest")


def live_indicators(
    ticks: DataFrame,
    tails: DataFrame,
    windows: Windows = DEFAULT_WINDOWS,
    small_batch: bool = False,
) -> DataFrame:
    """Compute ``LIVE_INDICATORS_SCHEMA`` rows for ticks in ``seq`` order, resuming from ``tails``.

    A live series only moves forward in time, so late ticks get nulls and affect no other row. They
    are scanned as a separate series, which avoids a second pass over the input. Set ``small_batch``
    to skip the series length check when the input is known to be small.
    """
    flagged = mark_late(
        (whole if small_batch else split)(
            _prepend_tails(tails, ticks), BY_SYMBOL, (_SORT_POSITION, "seq")
        )
    )
    blocks = flagged.regroup(flagged.own_rows(), (*BY_SYMBOL, "late"), windows.lookback)
    rows = _select_new_rows(add_indicators(blocks, windows, resumed=True))
    masked_columns = {
        name: F.expr(f"if(late, NULL, {name})") for name in COMPUTED_FIELDS
    }
    return rows.withColumns(
        {
            **masked_columns,
            "price": F.col("close"),
            "timestamp": format_utc_timestamp("ts"),
            "live_rsi": masked_columns["rsi"],
            "repaired": F.lit(False),
        }
    )


def _prepend_tails(tails: DataFrame, ticks: DataFrame) -> DataFrame:
    rows = ticks.unionByName(tails, allowMissingColumns=True)
    return rows.withColumn(
        _SORT_POSITION, F.nvl("tick_number", F.lit(_NEW_TICK_POSITION))
    )


def _select_new_rows(blocks: Blocks) -> DataFrame:
    return (
        blocks.own_rows()
        .where(F.col(_SORT_POSITION) == _NEW_TICK_POSITION)
        .drop(_SORT_POSITION)
    )
