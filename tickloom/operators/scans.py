"""Compute exponential moving averages and sliding frames in one Arrow pass over sorted blocks.

Window functions cannot express an exponential moving average (EMA). An EMA with window size n
equals the input value on the first n rows of a series, then applies a smoothing factor of 2/(n+1).
The scan tracks the residual (EMA minus value), which stays exactly 0 for a constant series:

    residual = decay * previous residual + impulse,  impulse = -decay * change,  decay = 1 - 2/(n+1)

Because this recurrence is linear, Spark can aggregate each block of a long series into one summary
row, and a prefix scan over those rows gives each block its initial residual (Blelloch, "Prefix Sums
and Their Applications", 1990). Large blocks skip that pass: their overlap is long enough for the
decay across it to underflow to 0.

Window functions are also slow on long sliding frames, which Spark re-aggregates for every row. The
scan computes these at a cost that is nearly independent of the frame length.

A task holds one Arrow batch in memory at a time, never a whole block or series.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from tickloom.functions.arrays import solve_recurrence
from tickloom.operators.blocks import Blocks
from tickloom.operators.cuts import BLOCK, IS_COUNTED, IS_OWNED

ROW = "_row"

_NUMBER, _SPAN = "_number", "_span"


@dataclass(frozen=True)
class Frame:
    """Double-typed columns computed from the current row and up to ``lookback`` preceding rows.

    ``compute`` receives arrays keyed by name: ``ROW``, the scanned value, each EMA's residual and
    the columns of earlier frames. ``lookback`` must include the lookback of any frame it reads.
    """

    columns: Sequence[str]
    lookback: int
    compute: Callable[[Mapping[str, np.ndarray]], Sequence[np.ndarray]]


def scan(
    blocks: Blocks,
    value: str,
    averages: Mapping[str, int],
    frames: Sequence[Frame] = (),
    numbered: bool = False,
    resumed: bool = False,
) -> Blocks:
    """Add EMA and frame columns, dropping duplicates and overlap rows.

    ``averages`` maps each EMA's output column to its window size. The blocks must have been split
    with ``before`` at least as large as every window and lookback. With ``numbered``, a
    ``tick_number`` column is also added.

    With ``resumed``, a series may start with rows from a previous run. Their ``tick_number`` and
    EMA values seed the computation for the new rows, where those columns are null on input.
    """
    blocks = blocks.distinct(
        {
            ROW: F.dense_rank().over(blocks.window),
            "_change": F.col(value) - F.lag(value).over(blocks.window),
            "_first_number": (
                F.first("tick_number").over(blocks.window) if resumed else F.lit(1)
            ),
        }
    )
    blocks = _with_impulses(blocks, value, averages, resumed)
    if blocks.cuts and (
        numbered or resumed or _needs_carry_over(blocks, averages, frames)
    ):
        blocks = _with_carry_over(blocks, averages)
    if numbered or resumed:
        blocks = blocks.with_columns({"tick_number": F.col(_NUMBER)})
    df = blocks.rows.drop("_change", "_first_number", _NUMBER, IS_COUNTED)
    df = df.sortWithinPartitions(*blocks.partition, *blocks.order)
    frame_fields = [
        StructField(name, DoubleType()) for frame in frames for name in frame.columns
    ]
    schema = StructType(
        [field for field in df.schema if field.name not in (ROW, IS_OWNED)]
        + frame_fields
    )
    column_names = schema.names

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, results in _scan_batches(batches, value, averages, frames):
            columns = [
                (
                    pa.array(results[name], from_pandas=True)
                    if name in results
                    else batch[name]
                )
                for name in column_names
            ]
            yield pa.record_batch(columns, names=column_names).filter(batch[IS_OWNED])

    scanned = df.mapInArrow(scan_partition, schema).withColumn(IS_OWNED, F.lit(True))
    return replace(blocks, rows=scanned).without_overlap()


def _decay(window_size: int) -> float:
    return 1 - 2 / (window_size + 1)


def _lookback(frames: Sequence[Frame]) -> int:
    return max((frame.lookback for frame in frames), default=1)


def _scan_batches(
    batches: Iterator[pa.RecordBatch],
    value: str,
    averages: Mapping[str, int],
    frames: Sequence[Frame],
) -> Iterator[tuple[pa.RecordBatch, dict[str, np.ndarray]]]:
    """Yield each batch with its computed columns, buffering lookback rows for the next batch."""
    lookback = _lookback(frames)
    arrays = {name: np.ones(lookback) for name in (ROW, value, *averages)}
    for batch in batches:
        for name, previous in arrays.items():
            arrays[name] = np.append(
                previous[-lookback:], batch[name].to_numpy(zero_copy_only=False)
            )
        same_block = arrays[ROW][lookback - 1 :] > 1
        results = {}
        for name, window_size in averages.items():
            residuals = arrays[name]
            residuals[lookback - 1 :] = solve_recurrence(
                same_block * _decay(window_size), residuals[lookback - 1 :]
            )
            results[name] = arrays[value] + residuals
        for frame in frames:
            results.update(
                zip(frame.columns, frame.compute(results | arrays), strict=True)
            )
        yield batch, {name: column[lookback:] for name, column in results.items()}


def _with_impulses(
    blocks: Blocks, value: str, averages: Mapping[str, int], resumed: bool
) -> Blocks:
    """Set each EMA column to its impulse, or to the initial residual on a block's first row."""
    is_first = F.col(ROW) == 1
    tick_number = F.expr(f"{ROW} + nvl(_first_number, 1L) - 1")
    columns = {_NUMBER: tick_number}
    for name, window_size in averages.items():
        initial_residual = (
            F.nvl(F.col(name) - F.col(value), F.lit(0.0)) if resumed else 0.0
        )
        columns[name] = (
            F.when(is_first, initial_residual)
            .when((F.col(BLOCK) <= 1) & (tick_number <= window_size), 0.0)
            .otherwise(F.col("_change") * -_decay(window_size))
        )
    return blocks.with_columns(columns)


def _needs_carry_over(
    blocks: Blocks, averages: Mapping[str, int], frames: Sequence[Frame]
) -> bool:
    """Return whether rows before any block's overlap can still affect an EMA."""
    if not averages:
        return False
    rows_to_underflow = math.log(math.ulp(0.0)) / math.log(
        _decay(max(2, *averages.values()))
    )
    return not blocks.cuts.overlap_reaches(
        math.ceil(rows_to_underflow) + _lookback(frames)
    )


def _with_carry_over(blocks: Blocks, averages: Mapping[str, int]) -> Blocks:
    """Propagate EMA residuals and tick numbers across block boundaries."""
    is_first = F.col(ROW) == 1
    updates = {
        name: F.nvl(F.when(is_first, F.col(f"_carry_{name}")), name)
        for name in averages
    }
    updates[_NUMBER] = F.expr(f"{_NUMBER} + nvl(_carry_{_NUMBER}, 0)")
    blocks = blocks.attach(_compute_carry_over(blocks, averages)).with_columns(updates)
    return blocks.drop(*(f"_carry_{name}" for name in updates))


def _compute_carry_over(blocks: Blocks, averages: Mapping[str, int]) -> DataFrame:
    """Compute the initial residuals and the row offset for each block after the first."""
    entire_block = blocks.window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset_column = f"_carry_{_NUMBER}"
    decay_steps = F.expr(f"{_SPAN} + 1 - {ROW}")
    summaries = (
        blocks.rows.where(F.col(BLOCK) > 0)
        .withColumn(_SPAN, F.count_if(IS_COUNTED).over(entire_block))
        .where(decay_steps >= 0)
        .groupBy(*blocks.partition, _SPAN)
        .agg(
            F.max(F.when(F.col(IS_COUNTED), F.col(_NUMBER))).alias(offset_column),
            *(
                F.sum(
                    F.col(name) * F.pow(F.lit(_decay(window_size)), decay_steps)
                ).alias(f"_carry_{name}")
                for name, window_size in averages.items()
            ),
        )
        .withColumn(BLOCK, F.col(BLOCK) + 1)
    )
    arrow_schema = to_arrow_schema(summaries.schema)

    def accumulate(series: pa.Table) -> pa.Table:
        columns = dict(
            zip(series.column_names, series.sort_by(BLOCK).columns, strict=True)
        )
        columns[offset_column] = np.cumsum(columns[offset_column].to_numpy())
        for name, window_size in averages.items():
            decays = _decay(window_size) ** columns[_SPAN].to_numpy()
            columns[f"_carry_{name}"] = solve_recurrence(
                decays, columns[f"_carry_{name}"].to_numpy()
            )
        return pa.table(columns).cast(arrow_schema)

    return (
        summaries.groupBy(*blocks.keys)
        .applyInArrow(accumulate, summaries.schema)
        .drop(_SPAN)
    )
