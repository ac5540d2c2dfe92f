"""Test connected components and batching helpers against pure-Python results."""

import random

import numpy as np
import pyarrow as pa

from tests.llm.corpora import reference_components
from tests.support import frame
from tickloom.llm.batches import TokenizedTexts, slice_texts, rebatch_by_key
from tickloom.llm.graph import connected_components
from tickloom.session import settings


def test_finds_chain_and_star_components_across_partitions(spark):
    chain = random.Random(0).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, n) for n in range(500, 700)),
        (5000, 5000),
    ]
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 5,
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        actual = connected_components(
            frame(spark, edges * 2, "id long, root long")
        ).collect()
    roots = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted(actual) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_rebatch_splits_only_at_key_boundaries():
    keys = np.repeat(np.arange(40), np.random.default_rng(0).integers(1, 60, 40))
    batches = pa.table({"key": keys}).to_batches(max_chunksize=37)
    batch_keys = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(batches, "key", min_bytes=400)
    ]
    assert sum(batch_keys, []) == keys.tolist() and len(batch_keys) > 10
    assert all(prev[-1] != curr[0] for prev, curr in zip(batch_keys, batch_keys[1:]))


def test_tokenization_splits_only_on_ascii_whitespace():
    texts = pa.array(
        ["skipped", " a\tb\x0b\x0c\r\na ", None, "", "c\xa0d\x1ce", " " * 50]
    )[1:]
    batches = [TokenizedTexts(chunk) for chunk in slice_texts(texts, max_bytes=12)]
    assert [count for batch in batches for count in batch.counts] == [3, 0, 0, 1, 0]
    assert batches[0].vocabulary.take(batches[0].ids).to_pylist() == ["a", "b", "a"]
