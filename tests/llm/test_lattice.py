"""Test lattice hashing against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from tests.llm.corpora import documents, reference_components
from tickloom.llm.lattice import (
    LatticeIndex,
    nearest_points,
    shortest_vectors,
    find_similar_vectors,
)

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        orthogonal - np.vecdot(orthogonal, vectors)[:, None] * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_no_neighbouring_lattice_point_is_nearer():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = nearest_points(points)
    offsets = shortest_vectors()
    assert (
        len(np.unique(offsets, axis=0)) == 240
        and (np.vecdot(offsets, offsets) == 2).all()
    )
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    assert ((points - nearest) @ offsets.T <= 1).all()


def test_recall_of_isolated_pairs_at_threshold(spark):
    rng = np.random.default_rng(1)
    anchors = normalize(rng.normal(size=(600, 64)))
    cosines = np.repeat([0.930001, 0.929999], 300)[:, None]
    vectors = np.vstack([anchors, rotate_vectors(anchors, cosines, rng)]).tolist()
    rows = [(n, vector, 0) for n, vector in enumerate(vectors)]
    actual = (
        find_similar_vectors(documents(spark, rows, EMBEDDINGS_SCHEMA))
        .orderBy("vec_id")
        .collect()
    )
    link_counts = np.array([row.n_links for row in actual[:600]])
    assert link_counts[:300].mean() >= 0.97 and not link_counts[300:].any()


@pytest.mark.parametrize("block_bytes", [2**20, 6000])
def test_cluster_links_and_components_match_brute_force(spark, block_bytes, busy_keys):
    rng = np.random.default_rng(2)
    centres = np.repeat(normalize(rng.normal(size=(4, 32))), [120, 30, 8, 2], axis=0)
    vectors = rotate_vectors(centres, rng.uniform(0.95, 1, (len(centres), 1)), rng)
    vectors = np.vstack([vectors, vectors[:20], 3 * vectors[:5]])
    labels = rng.integers(0, 5, len(vectors)) // 4
    ids = rng.permutation(len(vectors))
    adjacency = (normalize(vectors) @ normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    roots = reference_components(ids, ids[np.argwhere(adjacency)])
    expected = [
        (n, degree - 1, roots[n], roots[n] == n)
        for n, degree in zip(ids, adjacency.sum(axis=1))
    ]
    vectors_df = documents(
        spark, zip(ids.tolist(), vectors.tolist(), labels.tolist()), EMBEDDINGS_SCHEMA
    )
    result_df = find_similar_vectors(
        vectors_df, index=LatticeIndex(block_bytes=block_bytes)
    )
    assert sorted(result_df.collect()) == sorted(expected)


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(30, [1.0, 1.0], None), (31, [1.0, 1.0], None), (32, [1.0, 1.0, 0.0], 1)]
    singletons = [(None, 0, None, True)] + [(row[0], 0, row[0], True) for row in rows]
    rows += [(None, [1.0, 1.0], 1), (41, [1e300] * 2, 1), (42, [1e-300] * 2, 1)]
    result_df = find_similar_vectors(
        documents(spark, rows + rows[-1:], EMBEDDINGS_SCHEMA)
    ).orderBy("vec_id")
    assert (
        result_df.collect()
        == singletons + [(41, 1, 41, True)] + [(42, 1, 41, False)] * 2
    )


def test_empty_input(spark):
    assert find_similar_vectors(documents(spark, [], EMBEDDINGS_SCHEMA)).collect() == []
