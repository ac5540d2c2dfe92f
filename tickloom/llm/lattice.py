"""Near-duplicate embedding detection using locality-sensitive hashing (LSH) on the E8 lattice."""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    mark_run_starts,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    splitmix64,
)
from tickloom.llm.graph import (
    PairPredicate,
    map_groups,
    connected_components,
    assign_comparison_tiles,
    spanning_links,
    with_roots,
)
from tickloom.llm.spans import let
from tickloom.operators.skew import lookup_join, salted_join
from tickloom.session import stored

_ROW_BATCH_SIZE = 512


@dataclass(frozen=True)
class LatticeIndex:
    """Parameters for multi-probe LSH on the E8 lattice.

    Each of the ``tables`` randomly projects a unit vector to ``lattices * 8`` coordinates with
    standard deviation ``scale``, and quantizes each group of 8 to the nearest E8 point. The vector
    is indexed in that cell and in the ``probes`` nearest neighbouring cells. The defaults give
    about 99% recall for isolated pairs at a cosine similarity of 0.93, and nearly 100% at 0.95 and
    above. Lower thresholds need a smaller scale; labels with very many vectors need more lattices,
    plus more tables to maintain recall. ``block_bytes`` sets how many bytes of vectors are compared
    at a time and does not affect the result.
    """

    tables: int = 16
    lattices: int = 3
    probes: int = 3
    scale: float = 0.5
    seed: int = 0
    block_bytes: int = 2**20

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's cell keys across all tables and probes."""
        rng = np.random.default_rng(self.seed)
        shape = self.tables, self.lattices, 8
        shifts = rng.uniform(0, 2, shape)
        salts = rng.integers(2**62, size=shape)
        projection = rng.normal(0, self.scale, (vectors.shape[1], np.prod(shape)))
        roots = shortest_vectors()
        key_deltas = (salts @ (2 * roots.T).astype(np.int64)).reshape(self.tables, -1)
        keys = np.empty((len(vectors), self.tables, 1 + self.probes), np.int64)
        for start in range(0, len(vectors), _ROW_BATCH_SIZE):
            rows = slice(start, start + _ROW_BATCH_SIZE)
            points = (vectors[rows] @ projection).reshape(-1, *shape) + shifts
            nearest = nearest_points(points)
            keys[rows] = ((2 * nearest).astype(np.int64) * salts).sum(axis=(2, 3))[
                ..., None
            ]
            probe_scores = np.float32(points - nearest).reshape(-1, 8) @ np.float32(
                roots.T
            )
            probe_scores = probe_scores.reshape(len(points), self.tables, -1)
            for probe in range(1, self.probes + 1):
                best = probe_scores.argmax(axis=2)
                keys[rows, :, probe] += key_deltas[np.arange(self.tables), best]
                np.put_along_axis(probe_scores, best[..., None], -np.inf, axis=2)
        table_ids = np.arange(self.tables, dtype=np.uint64)[:, None]
        return (splitmix64(keys) + table_ids).reshape(len(keys), -1)


def shortest_vectors() -> np.ndarray:
    """Return the 240 E8 root vectors, the offsets from a lattice point to its neighbours."""
    axes = np.eye(8)
    integer_roots = [
        a * axes[i] + b * axes[j]
        for i, j in itertools.combinations(range(8), 2)
        for a, b in itertools.product((1, -1), repeat=2)
    ]
    half_integer_roots = [
        signs
        for signs in itertools.product((0.5, -0.5), repeat=8)
        if sum(signs) % 2 == 0
    ]
    return np.array(integer_roots + half_integer_roots)


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Quantize the last axis to E8: all integers or all half-integers, with an even sum."""
    candidates = []
    for shift in (0.0, 0.5):
        rounded = np.rint(points - shift)
        errors = points - shift - rounded
        is_max_error = np.abs(errors).argmax(axis=-1, keepdims=True) == np.arange(8)
        parity = rounded.sum(axis=-1, keepdims=True) % 2
        candidates.append(rounded + shift + np.copysign(is_max_error * parity, errors))
    int_sq_dist, half_sq_dist = (
        ((points - c) ** 2).sum(axis=-1, keepdims=True) for c in candidates
    )
    return np.where(int_sq_dist <= half_sq_dist, *candidates)


def find_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    index: LatticeIndex = LatticeIndex(),
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if they have the same ``label`` and the cosine similarity of their
    ``embedding``, in double precision, is at least ``min_cosine``. Candidate pairs that share an
    LSH cell are verified to build connected components; all links within each component are then
    counted exactly. ``component_id`` is the smallest id in the component, and that row is kept.
    Exact duplicate vectors are indexed once.

    A row has no links if its id or label is null, or if its vector is null, empty, all zeros or
    contains a null or non-finite value. Vectors of different dimensions are never linked. Rows that
    share an id are treated as one, using their minimum (label, vector), but all are returned.
    """
    ids = embeddings.select(F.col("vec_id").cast("long").alias("id"))
    normalized = stored(_normalize_embeddings(embeddings))
    deduped = stored(
        normalized.groupBy("digest", "scope", "vector").agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
    )
    components = with_roots(
        connected_components(_link_within_cells(deduped, min_cosine, index))
    )
    neighbour_counts = _count_neighbours(
        deduped.join(components, "id"), min_cosine, index.block_bytes
    )
    results = deduped.join(neighbour_counts, "id", "left").selectExpr(
        "digest", "nvl(reached, copies) - 1 AS n_links", "nvl(root, id) AS root"
    )
    results_by_id = salted_join(
        normalized.select("id", "digest"), results, ["digest"], ["id"]
    )
    return ids.join(results_by_id, "id", "left").selectExpr(
        "id AS vec_id",
        "nvl(n_links, 0) AS n_links",
        "nvl(root, id) AS component_id",
        "nvl(root = id, true) AS kept",
    )


def _normalize_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return one valid row per ``id`` with its unit ``vector``, ``scope`` (label) and ``digest``."""
    valid = embeddings.selectExpr(
        "CAST(vec_id AS long) AS id",
        "label AS scope",
        "CAST(embedding AS array<double>) AS vector",
    ).where(
        """id IS NOT NULL AND scope IS NOT NULL AND exists(vector, x -> x != 0)
        AND forall(vector, x -> abs(x) < double('inf'))"""
    )
    deduped = valid.groupBy("id").agg(F.min(F.struct("scope", "vector")).alias("row"))
    digest = F.struct(F.xxhash64("row"), F.xxhash64(F.lit(1), "row")).alias("digest")
    return deduped.select(
        "id", digest, "row.scope", _l2_normalize(F.col("row.vector")).alias("vector")
    )


def _l2_normalize(vector: Column) -> Column:
    """Scale to unit length, dividing by the largest magnitude first so squares cannot overflow."""

    def divide(values: Column, divisor: Column) -> Column:
        return let(divisor, lambda d: F.transform(values, lambda x: F.try_divide(x, d)))

    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    return let(
        divide(vector, max_abs),
        lambda scaled: divide(scaled, F.sqrt(_dot(scaled, scaled))),
    )


def _dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _flatten_vectors(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = batch["vector"].value_lengths().to_numpy()
    return batch["vector"].flatten().to_numpy(), lengths_to_offsets(lengths), lengths


def _link_within_cells(
    vectors: DataFrame, min_cosine: float, index: LatticeIndex
) -> DataFrame:
    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["vector"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                rows = batch.filter(lengths == length)
                cells = index.cells(_flatten_vectors(rows)[0].reshape(-1, length)).view(
                    np.int64
                )
                groups = (cells ^ rows["salt"].to_numpy()[:, None]).ravel()
                ids = np.repeat(rows["id"].to_numpy(), cells.shape[1])
                byte_sizes = np.full(len(ids), 8 * length, np.int64)
                yield pa.record_batch({"group": groups, "id": ids, "bytes": byte_sizes})

    def make_verifier(batch: pa.RecordBatch) -> PairPredicate:
        values, offsets, lengths = _flatten_vectors(batch)
        scopes = batch["scope"].dictionary_encode().indices.to_numpy()

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            matches = (scopes[left] == scopes[right]) & (
                lengths[left] == lengths[right]
            )
            left, right, dims = left[matches], right[matches], lengths[left[matches]]
            products = (
                values[concat_ranges(offsets[left], dims)]
                * values[concat_ranges(offsets[right], dims)]
            )
            matches[matches] = segment_sums(products, dims) >= min_cosine
            return matches

        return is_similar

    salted = vectors.select(
        "id", "vector", F.xxhash64("scope", F.size("vector")).alias("salt")
    )
    members = stored(salted.mapInArrow(assign_cells, "group long, id long, bytes long"))
    return spanning_links(
        members,
        vectors.select("id", "scope", "vector"),
        make_verifier,
        index.block_bytes,
    )


def _count_neighbours(
    vectors: DataFrame, min_cosine: float, block_bytes: int
) -> DataFrame:
    """Count the similar rows in each vector's component, including its own, as ``reached``.

    Core vectors, those within half the threshold angle of the component's centroid, are all linked
    to each other, so they are counted without comparison. The remaining pairs are compared in tiles.
    """
    coordinates = vectors.select("root", F.posexplode("vector"))
    sums = coordinates.groupBy("root", "pos").agg(F.sum("col").alias("x"))
    centroids = sums.groupBy("root").agg(
        F.sort_array(F.collect_list(F.struct("pos", "x"))).alias("sum")
    )
    centroids = centroids.select("root", _l2_normalize(F.col("sum.x")).alias("centre"))
    is_core = (
        _dot(F.col("vector"), F.col("centre")) > ((1 + min_cosine) / 2) ** 0.5 + 1e-9
    )
    members = stored(
        lookup_join(vectors, centroids, ["root"], salt_by=["id"]).select(
            F.col("root").alias("group"),
            "id",
            "copies",
            "vector",
            (8 * F.size("vector")).alias("bytes"),
            F.coalesce(is_core, F.lit(False)).alias("core"),
        )
    )
    tiles = assign_comparison_tiles(members, block_bytes).join(
        members.select("id", "copies", "vector"), "id"
    )
    partial_counts = map_groups(
        tiles, "tile", lambda batch: _count(batch, min_cosine), "id long, n long"
    )
    tile_counts = partial_counts.groupBy("id").agg(F.sum("n").alias("in_tiles"))
    core_counts = (
        members.where("core")
        .groupBy("group", "core")
        .agg(F.sum("copies").alias("in_core"))
    )
    return (
        salted_join(members, core_counts, ["group", "core"], ["id"], "left")
        .join(tile_counts, "id", "left")
        .selectExpr(
            "id", "group AS root", "nvl(in_core, 0) + nvl(in_tiles, 0) AS reached"
        )
    )


def _count(batch: pa.RecordBatch, min_cosine: float) -> pa.RecordBatch:
    values, offsets, _ = _flatten_vectors(batch)
    tiles, sides, copies = (
        batch[name].to_numpy() for name in ("tile", "side", "copies")
    )
    neighbour_counts = np.zeros(len(batch), np.int64)
    for start, stop in itertools.pairwise(
        [*np.flatnonzero(mark_run_starts(tiles)), len(batch)]
    ):
        vectors = values[offsets[start] : offsets[stop]].reshape(stop - start, -1)
        tile_sides = sides[start:stop]
        all_left = np.flatnonzero(tile_sides <= 0)
        right = np.flatnonzero(tile_sides >= 0)
        for left in np.array_split(all_left, len(all_left) // _ROW_BATCH_SIZE + 1):
            matches = (vectors[left] @ vectors[right].T >= min_cosine) | (
                left[:, None] == right
            )
            neighbour_counts[start + left] += matches @ copies[start + right]
            if sides[start]:
                neighbour_counts[start + right] += copies[start + left] @ matches
    return pa.record_batch({"id": batch["id"], "n": neighbour_counts})
