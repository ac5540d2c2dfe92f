"""Window functions over series that are too long for one task.

``Window.partitionBy("symbol")`` sends a symbol's whole history through a single task. ``split``
divides long series into blocks of similar size instead, and windows run per block:

* Blocks overlap. Each includes rows from adjacent blocks, so ``lag``, ``lead`` and sliding frames
  are exact on the rows it owns. The overlap is added map-side; the data is shuffled once.
* Cumulative aggregates use a carry: one summary row per block, accumulated per series.

Boundaries depend on row counts rather than time intervals, so bursts, gaps and repeated timestamps
cause no skew. Short series are not split, and if all are short the plan is that of a plain window.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.aggregates import TIME_ORDER
from tickloom.operators.cuts import (
    BLOCK,
    IS_COUNTED,
    IS_OWNED,
    BlockAssignment,
    broadcast_lookup,
    assign_blocks,
)
from tickloom.session import materialize

BY_SYMBOL = ("symbol",)

# Session config key for the maximum series length processed in a single task.
MAX_SERIES_ROWS = "spark.tickloom.maxSeriesRows"

_ONE_SERIES, _TASK = "_series", "_task"
# Splitting a short series costs more than it saves. A long one is split regardless of core count.
_SHORT_SERIES, _LONG_SERIES = 2**17, 2**22
_MAX_TASKS = 2**17

_COMBINE = {
    F.min: F.least,
    F.max: F.greatest,
    F.sum: lambda local, carry: F.coalesce(local + carry, local, carry),
}

Aggregate = tuple[Callable[[Column], Column], Column]


@dataclass(frozen=True)
class Blocks:
    """Ordered series whose rows are grouped into blocks that each fit one task."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    # None if every series is a single block.
    cuts: BlockAssignment | None = None
    # Target partition count; None if no repartition is pending.
    tasks: int | None = None

    @property
    def partition(self) -> tuple[str, ...]:
        """The partition columns that identify a block."""
        return (*self.keys, BLOCK, _TASK) if self.cuts else self.keys

    @cached_property
    def window(self) -> WindowSpec:
        """The ordered window over a block."""
        return Window.partitionBy(*self.partition).orderBy(*self.order)

    def frame(self, before: int) -> WindowSpec:
        """Return a window frame of the current row and up to ``before`` preceding rows."""
        return self.window.rowsBetween(-before, Window.currentRow)

    def with_columns(self, columns: Mapping[str, Column]) -> "Blocks":
        """Add or replace columns on all rows, including overlap rows."""
        return replace(
            self, rows=self._in_tasks().withColumns(dict(columns)), tasks=None
        )

    def drop(self, *columns: str) -> "Blocks":
        """Remove columns."""
        return replace(self, rows=self.rows.drop(*columns))

    def distinct(self, columns: Mapping[str, Column] | None = None) -> "Blocks":
        """Deduplicate rows, keeping the first occurrence, and add ``columns`` in the same pass.

        Duplicates are adjacent, so this needs no extra shuffle. Call it directly after ``split``
        so that duplicates numerous enough to overflow a block are dropped before they reach it.
        """
        blocks = self
        if self.cuts and self.rows is self.cuts.rows:
            blocks = replace(self, rows=self.cuts.thinned)
        is_first = F.rank().over(self.window) == F.row_number().over(self.window)
        flagged = blocks.with_columns({**(columns or {}), "_first_copy": is_first})
        return replace(
            flagged, rows=flagged.rows.where("_first_copy").drop("_first_copy")
        )

    def wanting(self, condition: Column) -> "Blocks":
        """Restrict the output to rows matching ``condition``; the rest remain as window context."""
        return self.with_columns({IS_OWNED: F.col(IS_OWNED) & condition})

    def among_last(self, count: int) -> Column:
        """Test whether a row is one of the last ``count`` in its block."""
        return F.lead(self.order[-1], count).over(self.window).isNull()

    def where(self, condition: Column | str, *columns: str) -> "Blocks":
        """Filter owned rows by ``condition``, selecting ``columns`` and those the blocks need."""
        required_columns = (*self.partition, *self.order, *columns, BLOCK, IS_OWNED)
        filtered = self.rows.where(condition).select(*dict.fromkeys(required_columns))
        return replace(self, rows=filtered).without_overlap()

    def without_overlap(self) -> "Blocks":
        """Drop overlap rows. The result supports running aggregates but not sliding frames."""
        return replace(
            self, rows=self.rows.where(IS_OWNED).withColumn(IS_COUNTED, F.lit(True))
        )

    def running(
        self,
        forward: Mapping[str, Aggregate],
        backward: Mapping[str, Aggregate] | None = None,
        pinned: bool = False,
    ) -> "Blocks":
        """Add cumulative ``(F.sum | F.min | F.max, value)`` aggregates over each full series.

        ``backward`` aggregates run from each row to the end of the series. Call ``without_overlap``
        first for these, and for values derived from earlier rows, which are wrong on overlap rows.
        The carries need a second pass; ``pinned`` materializes the rows to avoid recomputing them.
        """
        local_aggs = {}
        block_aggs = []
        carries = {}
        combined = {}
        for aggregates, direction in ((forward, F.asc), (backward, F.desc)):
            if not aggregates:
                continue
            running_window = (
                Window.partitionBy(*self.partition)
                .orderBy(*map(direction, self.order))
                .rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            carry_window = (
                Window.partitionBy(*self.keys)
                .orderBy(direction(BLOCK))
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            for name, (agg_func, value) in aggregates.items():
                local_aggs[name] = agg_func(value).over(running_window)
                if self.cuts:
                    carry = f"_carry_{name}"
                    block_aggs.append(
                        agg_func(F.when(F.col(IS_COUNTED), value)).alias(carry)
                    )
                    carries[carry] = agg_func(carry).over(carry_window)
                    combined[name] = _COMBINE[agg_func](F.col(name), F.col(carry))
        blocks = self.with_columns(local_aggs)
        if pinned:
            blocks = replace(blocks, rows=materialize(blocks.rows))
        if not self.cuts:
            return blocks
        split_rows = (blocks if pinned else self).rows.where(F.col(BLOCK) > 0)
        summaries = split_rows.groupBy(*self.partition).agg(*block_aggs)
        return (
            blocks.attach(summaries.withColumns(carries))
            .with_columns(combined)
            .drop(*carries)
        )

    def numbered(self, name: str, pinned: bool = False) -> "Blocks":
        """Add a 1-based row number within each full series."""
        return self.running({name: (F.sum, F.lit(1))}, pinned=pinned)

    def attach(self, per_block: DataFrame) -> "Blocks":
        """Broadcast-join one row per block of the split series; ``split`` caps the block count."""
        rows = broadcast_lookup(self.rows, per_block.drop(_TASK), (*self.keys, BLOCK))
        return replace(self, rows=rows)

    def own_rows(self) -> DataFrame:
        """Return the owned rows, without overlap rows or internal columns."""
        return self.rows.where(IS_OWNED).drop(
            BLOCK, IS_OWNED, IS_COUNTED, _ONE_SERIES, _TASK
        )

    def regroup(
        self, rows: DataFrame, keys: Sequence[str], before: int = 0
    ) -> "Blocks":
        """Split ``rows`` taken from these series, skipping the size check if all were short."""
        if self.cuts:
            return split(materialize(rows), keys, self.order, before)
        return whole(rows, keys, self.order)

    def _in_tasks(self) -> DataFrame:
        if self.tasks is None:
            return self.rows
        if self.cuts:
            return self.rows.repartitionById(self.tasks, _TASK)
        return self.rows.repartition(self.tasks, *self.keys)


def whole(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Blocks:
    """Create one block per series, for series that are known to be short."""
    rows, keys = _ensure_partition_keys(rows, keys, order)
    assigned = rows.withColumns(
        {BLOCK: F.lit(0), IS_OWNED: F.lit(True), IS_COUNTED: F.lit(True)}
    )
    return Blocks(assigned, keys, tuple(order))


def split(
    rows: DataFrame,
    keys: Sequence[str] = BY_SYMBOL,
    order: Sequence[str] = TIME_ORDER,
    before: int = 0,
    after: int = 0,
) -> Blocks:
    """Split every series that exceeds the per-core share of ``rows`` into blocks.

    Each row sees at least ``before`` preceding and ``after`` following distinct rows of its series,
    and a series' first ``before`` rows appear only in its first block. ``keys`` may be empty. Rows
    that tie on keys and order must be duplicates; they are kept until ``Blocks.distinct`` runs.

    The key and order columns are scanned before the main pass, so materialize expensive input.
    """
    rows, keys = _ensure_partition_keys(rows, keys, order)
    total_rows, max_length = (
        rows.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
    )
    blocks = whole(rows, keys, order)
    spark = rows.sparkSession
    if not total_rows:
        return blocks
    rows_per_core = total_rows // spark.sparkContext.defaultParallelism
    configured_limit = int(spark.conf.get(MAX_SERIES_ROWS, str(_LONG_SERIES)))
    limit = min(max(rows_per_core, _SHORT_SERIES), configured_limit)
    rows_per_task = max(min(rows_per_core, _SHORT_SERIES // 2), limit // 8, 1)
    tasks = min(max(total_rows // rows_per_task, 2), _MAX_TASKS)
    if max_length <= limit:
        return replace(blocks, tasks=tasks)
    assignment = assign_blocks(
        rows, keys, order, before, after, total_rows, math.ceil(limit / 4)
    )
    # Assign a series' blocks to tasks round-robin; hash partitioning would cause skew.
    task_id = F.pmod(F.hash(*keys) + F.col(BLOCK), tasks).cast("int")
    rows, deduped = (
        df.withColumn(_TASK, task_id) for df in (assignment.rows, assignment.thinned)
    )
    return replace(
        blocks,
        rows=rows,
        cuts=replace(assignment, rows=rows, thinned=deduped),
        tasks=tasks,
    )


def _ensure_partition_keys(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, tuple[str, ...]]:
    """Add a constant key if there is none. A literal would be constant-folded out of hash joins."""
    if keys:
        return rows, tuple(keys)
    return rows.withColumn(_ONE_SERIES, F.pmod(F.hash(order[-1]), 1)), (_ONE_SERIES,)
