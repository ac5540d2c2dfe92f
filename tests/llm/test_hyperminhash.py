"""Test near-duplicate detection against a brute-force pairwise comparison."""

import itertools

import numpy as np
import pytest

from tests.llm.corpora import (
    documents,
    replace_words,
    generate_text,
    reference_components,
)
from tests.support import get_data_dir
from tickloom.llm import queries
from tickloom.llm.batches import splitmix64
from tickloom.llm.hyperminhash import (
    Similarity,
    drop_near_duplicates,
    estimate_jaccard,
    find_near_duplicates,
    compute_sketch_registers,
)


def brute_force_duplicates(rows, shingle_words):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingles[doc_id] = {hash(tuple(words[i : i + shingle_words])) for i in starts}
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in itertools.combinations(
            shingles.items(), 2
        )
        if (overlap := len(left & right))
        and 100 * overlap >= 80 * (len(left) + len(right) - overlap)
    ]
    roots = reference_components(shingles, edges)
    return sorted(
        (key, len(shingles[key]), root, key == root) for key, root in roots.items()
    )


def make_edge_case_texts():
    base = generate_text(0, 150)
    passage = generate_text(1, 60)
    long_text = generate_text(2, 40_000)
    words = [f"w{n}" for n in range(160)]
    return [
        *(None, "", " \n", None, "one", "ONE", "one two", "two one", "É", "é"),
        *(long_text, replace_words(long_text, 0, 50), long_text[:9000]),
        *[base.upper()] * 20,
        *(replace_words(base, seed, 1 + seed % 5) for seed in range(90)),
        *(
            f"{passage} {generate_text(seed, 3 + seed % 25)}"
            for seed in range(100, 160)
        ),
        *(" ".join(words[i : i + 60]) for i in range(0, 100, 5)),
        *("a b c d e f g h", "a b c d e f g", "k l m n o p q", "k l m n o p"),
    ]


@pytest.mark.parametrize("similarity", [Similarity(), Similarity(4, block_bytes=6000)])
def test_components_match_brute_force(spark, similarity, busy_keys):
    rows = [
        (n * 7919 % 1009 - 300, text) for n, text in enumerate(make_edge_case_texts())
    ]
    actual = find_near_duplicates(documents(spark, rows), similarity).collect()
    assert sorted(actual) == brute_force_duplicates(rows, similarity.shingle_words)


def test_sample_corpus_matches_brute_force(spark):
    data_dir = get_data_dir("sf0.01")
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.near_duplicate_documents(spark, data_dir).collect()
    assert sorted(actual) == brute_force_duplicates(rows, 4)


def test_deduplication_handles_duplicate_and_null_ids(spark):
    a, b, c = (generate_text(seed, 30) for seed in range(3))
    rows = [
        (1, a),
        (1, a),
        (2, a),
        (3, b),
        (3, c),
        (4, c),
        (None, a),
        (None, a),
        (5, None),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [(None, a), (None, a), (1, a), (3, min(b, c)), (5, None)]
    assert deduped_df.select("doc_id", "text").orderBy("doc_id").collect() == expected


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("common, slack", [(0, 8e-5), (1000, 0.005), (1800, 0.005)])
def test_jaccard_estimates_are_unbiased_after_collision_correction(common, slack):
    sizes = np.full(1500, 2000)
    elements = np.arange(2000) + 10_000 * np.arange(len(sizes))[:, None]
    left, right = (
        compute_sketch_registers(splitmix64(elements.ravel() + shift), sizes, 160)
        for shift in (0, 2000 - common)
    )
    estimates = estimate_jaccard(left, right, sizes, sizes)
    assert estimates.mean() == pytest.approx(common / (4000 - common), abs=slack)
    assert (left == right).mean() > estimates.mean() + 1e-4
