"""Connected components from candidate groups, without enumerating all pairs in a group."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import mark_run_starts, rebatch_by_key
from tickloom.operators.skew import salted_join
from tickloom.session import stored

# A matcher takes a batch of items and returns a predicate that tests which row pairs are linked.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
Matcher = Callable[[pa.RecordBatch], PairPredicate]

# Approximate number of members replicated to every block of a split group to connect the blocks.
_NUM_REPRESENTATIVES = 8


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node of the (``id``, ``root``) links to the smallest node in its component.

    The smallest node of a component has no row. Each iteration merges the roots that a node points
    to and then applies pointer jumping, so the number of iterations is logarithmic in the length
    of a chain.
    """
    while True:
        forest = stored(
            map_groups(
                links.select("id", "root"),
                "id",
                _contract_to_stars,
                "id long, root long",
            )
        )
        roles = forest.selectExpr("stack(2, id, 1, 0, root, 0, 1) AS (node, leaf, hub)")
        role_counts = roles.groupBy("node").agg(
            (F.sum("leaf") + F.max("hub")).alias("roles")
        )
        if not role_counts.where("roles > 1").count():
            return forest
        next_roots = forest.groupBy(F.col("id").alias("root")).agg(
            F.min("root").alias("further")
        )
        joined = salted_join(forest, next_roots, ["root"], ["id"], "left")
        links = joined.selectExpr("id", "nvl(further, root) AS root")


def with_roots(components: DataFrame) -> DataFrame:
    """Add a row for each component's smallest node, which is its own root."""
    return components.unionByName(
        components.selectExpr("root AS id", "root").distinct()
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Shuffle by ``key`` and apply ``func`` to batches that each hold many complete groups."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(func, rebatch_by_key(batches, key))

    return (
        df.repartition(key).sortWithinPartitions(key).mapInArrow(map_partition, schema)
    )


def spanning_links(
    members: DataFrame, items: DataFrame, matcher: Matcher, block_bytes: int
) -> DataFrame:
    """Return links (``id``, ``root``) with the same connectivity as testing all pairs per group.

    ``members`` has ``group``, ``id`` and the item's size as ``bytes``. ``items`` has ``id`` and
    the columns that ``matcher`` reads. Pairs that are already connected are skipped.

    A group larger than ``block_bytes`` is split into blocks, with a few representatives replicated
    to every block. In a group of near-duplicates this connects almost all members to one core
    component. The remaining members are then compared with every other block in tiles of bounded
    size, so no link is lost.
    """
    totals = members.groupBy("group").agg(
        F.count("*").alias("count"),
        _block_count(F.sum("bytes"), block_bytes).alias("blocks"),
    )
    candidates = _join_group_totals(members, totals.where("count > 1"))
    member_hash = F.xxhash64("id", "group")
    n_blocks = F.col("blocks")
    n_representatives = F.least(F.lit(_NUM_REPRESENTATIVES), F.col("count") / n_blocks)
    is_representative = (n_blocks > 1) & (
        F.pmod(F.xxhash64(member_hash), "count") < n_representatives
    )
    block_ids = F.when(is_representative, F.sequence(F.lit(0), n_blocks - 1)).otherwise(
        F.array(F.pmod(member_hash, n_blocks))
    )
    block_items = (
        candidates.join(items, "id")
        .withColumn("block", F.explode(block_ids))
        .withColumns(
            {
                "tile": F.xxhash64("group", "block"),
                "leads": is_representative,
                "split": n_blocks > 1,
            }
        )
        .drop("count", "blocks", "block")
    )

    def link_blocks(batch: pa.RecordBatch) -> pa.RecordBatch:
        roots = _find_tile_roots(batch, matcher, np.zeros(len(batch), bool))
        linked = batch.select(["group", "id", "bytes", "split"]).append_column(
            "root", roots
        )
        return linked.filter(
            _get_mask(batch, "split") | (roots.to_numpy() != batch["id"].to_numpy())
        )

    def link_tiles(batch: pa.RecordBatch) -> pa.RecordBatch:
        roots = _find_tile_roots(batch, matcher, _get_mask(batch, "core"))
        return _contract_to_stars(batch.select(["id"]).append_column("root", roots))

    schema = "group long, id long, bytes long, split boolean, root long"
    block_links = stored(map_groups(block_items, "tile", link_blocks, schema))
    links = block_links.select("id", "root")
    split_members = block_links.where("split")
    if split_members.isEmpty():
        return links
    component_sizes = split_members.groupBy("group", "root").count()
    cores = component_sizes.groupBy("group").agg(
        F.sum("count").alias("count"),
        F.max(F.struct("count", "root"))["root"].alias("largest"),
    )
    core_membership = (
        _join_group_totals(split_members, cores)
        .groupBy("group", "id", "bytes")
        .agg(F.bool_or(F.col("root") == F.col("largest")).alias("core"))
    )
    tiles = assign_comparison_tiles(stored(core_membership), block_bytes).withColumn(
        "leads", ~F.col("core")
    )
    return links.unionByName(
        map_groups(tiles.join(items, "id"), "tile", link_tiles, "id long, root long")
    )


def assign_comparison_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Assign rows of ``group``, ``id``, ``bytes`` and ``core`` to tiles of at most two blocks.

    Every pair in a group is covered, unless both members are in its core. Each pair appears exactly
    once: on opposite sides (``side`` -1 and 1) of a ``tile``, or in a one-block tile (``side`` 0).
    """
    block_counts = members.groupBy("group").agg(
        F.count("*").alias("count"),
        _block_count(F.sum(F.when(~F.col("core"), F.col("bytes"))), block_bytes).alias(
            "outer"
        ),
        _block_count(F.sum(F.when(F.col("core"), F.col("bytes"))), block_bytes).alias(
            "inner"
        ),
    )
    assignments = _join_group_totals(
        members, block_counts.where("outer > 0")
    ).selectExpr(
        "group",
        "id",
        "core",
        "if(core, outer + pmod(xxhash64(id), inner), pmod(xxhash64(id), outer)) AS block",
        "explode(sequence(0, if(core, outer, outer + inner) - 1)) AS other",
    )
    return assignments.selectExpr(
        "xxhash64(group, least(block, other), greatest(block, other)) AS tile",
        "CAST(sign(block - other) AS int) AS side",
        "id",
        "core",
    )


def _join_group_totals(members: DataFrame, totals: DataFrame) -> DataFrame:
    """Join members to their group's totals, salting each group according to its ``count``."""
    totals = stored(totals)
    return salted_join(members, totals, ["group"], ["id"], counts=totals)


def _block_count(total_bytes: Column, block_bytes: int) -> Column:
    return F.ceil(F.coalesce(total_bytes, F.lit(0)) / block_bytes)


def _get_mask(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch[name].to_numpy(zero_copy_only=False)


def _find_tile_roots(
    batch: pa.RecordBatch, matcher: Matcher, is_core: np.ndarray
) -> pa.Array:
    """For each row, return the id of the first row in its tile that it is connected to.

    All tiles are processed in lockstep. Each step takes a tile's next row as the pivot and tests it
    against the later rows not yet connected to it. Rows marked ``leads`` sort first; rows in the
    ``is_core`` mask start out connected.
    """
    is_linked = matcher(batch)
    ids = batch["id"].to_numpy()
    tiles = batch["tile"].to_numpy()
    order = np.lexsort((ids, ~_get_mask(batch, "leads"), tiles))
    tiles = tiles[order]
    is_core = is_core[order]
    indices = np.arange(len(batch))
    parent = np.maximum.accumulate(
        np.where(mark_run_starts(tiles, is_core) | ~is_core, indices, 0)
    )
    pending = indices
    while len(pending):
        is_pivot = mark_run_starts(tiles[pending])
        tile_indices = np.cumsum(is_pivot) - 1
        pivots = pending[is_pivot][tile_indices]
        disconnected = parent[pending] != parent[pivots]
        left = pivots[disconnected]
        right = pending[disconnected]
        linked = is_linked(order[left], order[right])
        _merge(parent, left[linked], right[linked], pending)
        unfinished = (
            np.bincount(tile_indices[disconnected], minlength=tile_indices[-1] + 1) > 0
        )
        pending = pending[unfinished[tile_indices] & ~is_pivot]
    _compress_paths(parent, indices)
    roots = np.empty_like(ids)
    roots[order] = ids[order][parent]
    return pa.array(roots)


def _contract_to_stars(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Replace a batch of links with one link from each node to the smallest node it can reach."""
    endpoints = np.concatenate([batch["id"].to_numpy(), batch["root"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    parent = np.arange(len(nodes))
    _merge(parent, *node_indices.reshape(2, -1), np.arange(len(nodes)))
    roots = nodes[parent]
    return pa.record_batch({"id": nodes, "root": roots}).filter(nodes != roots)


def _merge(
    parent: np.ndarray, left: np.ndarray, right: np.ndarray, nodes: np.ndarray
) -> None:
    """Union the sets of each pair. All ``nodes`` point directly at their roots before and after."""
    while (disconnected := parent[left] != parent[right]).any():
        left = left[disconnected]
        right = right[disconnected]
        roots = parent[left], parent[right]
        np.minimum.at(parent, np.maximum(*roots), np.minimum(*roots))
        _compress_paths(parent, nodes)


def _compress_paths(parent: np.ndarray, nodes: np.ndarray) -> None:
    while ((grandparent := parent[parent[nodes]]) != parent[nodes]).any():
        parent[nodes] = grandparent
