"""Repair live indicators by reprocessing late-arriving ticks in event-time order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, time_bucket
from tickloom.operators.blocks import BY_SYMBOL
from tickloom.operators.indicators import DEFAULT_WINDOWS, Windows
from tickloom.operators.live import COMPUTED_FIELDS, continue_indicators, series_tails
from tickloom.operators.skew import lookup_join
from tickloom.operators.ticks import filter_valid_ticks
from tickloom.session import materialize
from tickloom.sources.tables import Table

_UNAFFECTED_ROW_PREDICATE = "(struct(ts, seq) < first_wrong) IS TRUE"


def repair_series(
    live_table: Table,
    late_ticks: DataFrame,
    windows: Windows = DEFAULT_WINDOWS,
    archive: DataFrame | None = None,
) -> DataFrame:
    """Recompute each series in a ``LIVE_INDICATORS_SCHEMA`` table from its earliest late tick.

    Earlier rows are unchanged and provide the lookback tail. ``live_rsi`` retains the value
    computed by the live job. Pass ``archive`` if the series were warmed up from one. Returns
    the new tails of the repaired series.
    """
    repair_starts = materialize(
        late_ticks.groupBy("symbol").agg(
            F.min(F.struct("ts", "seq")).alias("first_wrong")
        )
    )
    live_rows, incomplete_symbols = _read_with_lookback(
        live_table, repair_starts, windows, warmed_up=archive is not None
    )
    if archive is not None:
        full_recomputes = incomplete_symbols.withColumn("first_wrong", F.lit(None))
        repair_starts = repair_starts.join(
            incomplete_symbols, "symbol", "anti"
        ).unionByName(full_recomputes)
    affected = lookup_join(live_rows, repair_starts, BY_SYMBOL)
    tails = materialize(
        series_tails(affected.where(_UNAFFECTED_ROW_PREDICATE), windows)
    )
    ticks = affected.where(f"NOT {_UNAFFECTED_ROW_PREDICATE}").drop(
        "first_wrong", *COMPUTED_FIELDS
    )
    ticks = ticks.withColumn("repaired", F.lit(True))
    if archive is not None:
        archived_ticks = lookup_join(
            filter_valid_ticks(archive), incomplete_symbols, BY_SYMBOL
        )
        ticks = ticks.unionByName(archived_ticks, allowMissingColumns=True)
    # Archived ticks have a null ``repaired``, so they sort first when timestamps tie.
    corrected = materialize(
        continue_indicators(ticks, tails, windows, order=("ts", "repaired", "seq"))
    )
    live_table.upsert(corrected.where("repaired"), keys=("symbol", "seq"))
    return series_tails(corrected, windows, tails)


def _read_with_lookback(
    live_table: Table, repair_starts: DataFrame, windows: Windows, warmed_up: bool
) -> tuple[DataFrame, DataFrame]:
    """Read from the first affected day, adding earlier days until each series has enough lookback.

    Also return the symbols whose lookback is incomplete because it extends into an archive.
    """
    days, step = live_table.days(), 1
    start_index = days.index(
        repair_starts.agg(F.min(time_bucket("first_wrong.ts", DAY))).first()[0]
    )
    has_lookback = (
        f"count_if({_UNAFFECTED_ROW_PREDICATE} AND NOT late) >= {windows.lookback}"
    )
    if not warmed_up:
        has_lookback += " OR any(tick_number <=> 1)"
    while True:
        live_rows = live_table.read(days[start_index:]).drop("day")
        by_symbol = lookup_join(live_rows, repair_starts, BY_SYMBOL).groupBy("symbol")
        lookback_status = by_symbol.agg(F.expr(has_lookback).alias("suffices"))
        incomplete_symbols = lookback_status.where("NOT suffices").select("symbol")
        if start_index == 0 or incomplete_symbols.isEmpty():
            return live_rows, incomplete_symbols
        start_index = max(start_index - step, 0)
        step = 2 * step
