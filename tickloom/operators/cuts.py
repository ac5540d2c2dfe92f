"""Block boundary selection and row-to-block assignment for long series.

About one row in ``stride`` is sampled by hash as a *marker*, and each series is split at a fixed
interval of markers. Markers are actual rows, so a range of n markers is guaranteed to contain at
least n distinct rows. An overlap measured in markers is therefore always large enough, and overlap
membership can be determined per row, before the shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.session import materialize

# 0 for an unsplit series; the blocks of a split series are numbered from 1.
BLOCK = "_block"
# False for overlap rows replicated from an adjacent block.
IS_OWNED = "_own"
# True from a block's first row, including overlap, up to the first row of the next block.
IS_COUNTED = "_counted"

_MAX_SAMPLES = 2**26
_MAX_BOUNDARIES = 2**19
_SAMPLE_HITS_PER_BLOCK = 16


@dataclass(frozen=True)
class _BoundarySpacing:
    """Rows per marker, markers per block, and markers of overlap on each side of a split point."""

    stride: int
    block: int
    before: int
    after: int


@dataclass(frozen=True)
class BlockAssignment:
    """Rows annotated with ``BLOCK``, ``IS_OWNED`` and ``IS_COUNTED``, before the shuffle.

    ``rows`` retains all duplicates. ``thinned`` may omit some and is only used for deduplication.
    """

    rows: DataFrame
    thinned: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    usual_overlap: int

    def overlap_reaches(self, min_rows: int) -> bool:
        """Check that each block after a series' first has ``min_rows`` preceding overlap rows."""
        if self.usual_overlap < 2 * min_rows:
            return False
        overlap_key = F.when(
            F.expr(f"{IS_COUNTED} AND NOT {IS_OWNED}"), F.struct(*self.order)
        )
        later_blocks = self.rows.where(F.col(BLOCK) > 1).groupBy(*self.keys, BLOCK)
        lacks_overlap = F.max(IS_OWNED) & (F.count_distinct(overlap_key) < min_rows)
        return later_blocks.agg(lacks_overlap.alias("_short")).where("_short").isEmpty()


def assign_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    before: int,
    after: int,
    total_rows: int,
    block_rows: int,
) -> BlockAssignment:
    """Split series into blocks of about ``block_rows`` rows, or more to limit the block count.

    The boundaries are broadcast, so their spacing is doubled until they fit ``_MAX_BOUNDARIES``.
    """
    overlap = max(before, 1), max(after, 1)
    markers_per_block = max(
        2 * sum(overlap), min(block_rows, max(512, 16 * sum(overlap)))
    )
    stride = max(block_rows // markers_per_block, math.ceil(total_rows / _MAX_SAMPLES))
    spacing = _BoundarySpacing(stride, markers_per_block, *overlap)
    sizes = F.size("_boundaries")
    while True:
        candidates = materialize(_find_boundaries(rows, keys, order, spacing))
        stats = candidates.agg(
            F.sum(sizes), F.max(sizes), F.count_if("_crowded")
        ).first()
        total_boundaries, max_per_series, num_skewed_series = (
            stat or 0 for stat in stats
        )
        if total_boundaries <= _MAX_BOUNDARIES:
            break
        spacing = replace(spacing, stride=2 * spacing.stride)

    boundaries = candidates.where(sizes > 0).drop("_crowded")

    def assign_rows(df: DataFrame) -> DataFrame:
        indexed = _count_preceding_boundaries(
            broadcast_lookup(df, boundaries, keys), order, max_per_series
        )
        return _place(indexed, before > 0, after > 0).select(
            *rows.columns, BLOCK, IS_OWNED, IS_COUNTED
        )

    assigned = assign_rows(rows)
    deduped = assign_rows(rows.distinct()) if num_skewed_series else assigned
    return BlockAssignment(
        assigned, deduped, keys, order, usual_overlap=before * spacing.stride
    )


def broadcast_lookup(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Null-safe left-join a broadcast table with at most one row per block of a split series."""
    aliases = {name: f"_lookup_{name}" for name in join_keys}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    joined = rows.join(
        F.broadcast(lookup.withColumnsRenamed(aliases)), conditions, "left"
    )
    return joined.drop(*aliases.values())


def _find_boundaries(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    spacing: _BoundarySpacing,
) -> DataFrame:
    """Collect the overlap start, split point and overlap end of every split, per series.

    Duplicates of a row cannot be split across blocks. The same pass therefore takes a random sample
    and flags a series as ``_crowded`` if one row appears often enough to fill a block.
    """
    sample_flags = {
        "_is_mark": F.pmod(F.xxhash64(*order), spacing.stride) == 0,
        "_seen": F.rand(seed=0)
        < _SAMPLE_HITS_PER_BLOCK / (spacing.block * spacing.stride),
    }
    series_window = Window.partitionBy(*keys).orderBy(*order)
    is_boundary = F.expr(
        f"_is_mark AND _mark > {spacing.after} "
        f"AND _mark % {spacing.block} IN ({spacing.block - spacing.before}, 0, {spacing.after})"
    )
    boundaries = F.sort_array(F.collect_list(F.when(is_boundary, F.struct(*order))))
    return (
        rows.select(*keys, *order)
        .withColumns(sample_flags)
        .where("_is_mark OR _seen")
        .groupBy(*keys, *order, "_is_mark")
        .agg((F.count_if("_seen") >= _SAMPLE_HITS_PER_BLOCK).alias("_crowded"))
        .withColumn("_mark", F.count_if("_is_mark").over(series_window))
        .where(is_boundary | F.col("_crowded"))
        .groupBy(*keys)
        .agg(boundaries.alias("_boundaries"), F.max("_crowded").alias("_crowded"))
    )


def _count_preceding_boundaries(
    rows: DataFrame, order: tuple[str, ...], max_count: int
) -> DataFrame:
    """Add the number of boundaries before each row, using a binary search unrolled into columns."""
    rows = rows.withColumns({"_passed": F.lit(0), "_position": F.struct(*order)})
    for bit in reversed(range(max_count.bit_length())):
        precedes = f"get(_boundaries, _passed | {2**bit - 1}) < _position"
        rows = rows.withColumn(
            "_passed", F.expr(f"if({precedes}, _passed | {2**bit}, _passed)")
        )
    return rows


def _place(rows: DataFrame, has_lookback: bool, has_lookahead: bool) -> DataFrame:
    """Assign each row to its block and replicate overlap rows to the adjacent block.

    Each split has three boundaries, so ``_passed % 3`` identifies which overlap a row is in.
    """
    copy_to_next = f"{has_lookback} AND _passed % 3 = 1"
    copy_to_previous = f"{has_lookahead} AND _passed % 3 = 2"
    shifts = f"if({copy_to_next}, array(0, 1), if({copy_to_previous}, array(0, -1), array(0)))"
    block_columns = {
        BLOCK: F.expr("if(_is_cut, (_passed + 4) div 3 + _shift, 0)"),
        IS_OWNED: F.expr("_shift = 0"),
        IS_COUNTED: F.expr(f"_shift = int({copy_to_next})"),
    }
    return (
        rows.withColumn("_is_cut", F.isnotnull("_boundaries"))
        # With plain explode, the optimizer would infer a filter and inline the binary search in it.
        .withColumn("_shift", F.explode_outer(F.expr(shifts))).withColumns(
            block_columns
        )
    )
