"""Test multi-pass joins of texts with weights, and disk cleanup of intermediate tables."""

import time
from pathlib import Path

import numpy as np
import pytest

from tests.llm.corpora import documents
from tickloom.llm.batches import TokenizedTexts, segment_ids
from tickloom.llm.keyed import (
    sort_with_indices,
    mix_keys,
    text_digest,
    unmix_keys,
    weight_sums,
)
from tickloom.llm.scratch import stored_for_now, materialize_sequentially


@pytest.mark.parametrize(
    "shard_bytes", [2**23, 2**11], ids=["one part", "several passes"]
)
def test_sums_all_weights_for_each_key_occurrence(spark, shard_bytes):
    def extract_keys(texts):
        tokens = TokenizedTexts(texts)
        keys = np.array(
            [int(word or 0) for word in tokens.vocabulary.to_pylist()], np.int64
        )
        return keys[tokens.ids], segment_ids(tokens.counts), tokens.counts

    rng = np.random.default_rng(0)
    keys = [0, 1, 2**31, *rng.integers(2**62, size=200).tolist()]
    weights = [(key, n / 4 - 9) for n, key in enumerate(keys[:150] + keys[:20])]
    texts = [
        None,
        " ",
        *(" ".join(map(str, rng.choice(keys, n))) for n in [*range(40), 900]),
    ]
    docs = documents(spark, [*enumerate(texts + texts[-3:] + ["1 1"] * 300)])
    weights_df = spark.createDataFrame(weights, "key long, weight double")
    sums_df = weight_sums(docs, extract_keys, weights_df, shard_bytes)
    actual = docs.withColumn("digest", text_digest()).join(sums_df, "digest").collect()
    assert len(actual) == docs.count()
    for row in actual:
        row_keys = [*map(int, (row.text or "").split())]
        assert row.words == len(row_keys)
        assert row.total == sum(weight * row_keys.count(key) for key, weight in weights)


@pytest.mark.parametrize("size", [0, 1, 1024, 5000])
@pytest.mark.parametrize("bits", [4, 20, 63])
def test_key_sort_is_stable_and_mixing_is_reversible(size, bits):
    keys = np.random.default_rng(0).integers(2**bits, size=size)
    assert (mix_keys(keys) >= 0).all() and np.array_equal(
        unmix_keys(mix_keys(keys)), keys
    )
    for input_keys in (keys, mix_keys(keys)):
        sorted_keys, indices = sort_with_indices(input_keys)
        assert np.array_equal(indices, np.argsort(input_keys, kind="stable"))
        assert np.array_equal(sorted_keys, input_keys[indices])


def test_temporary_table_deletes_only_its_own_files_on_error(spark, scratch):
    source_df = materialize_sequentially(spark.range(3), spark.range(3, 5))
    files_before = set(scratch.rglob("*.parquet"))
    with pytest.raises(KeyError), stored_for_now(source_df) as temp_df:
        assert temp_df.count() == 5 and set(scratch.rglob("*.parquet")) > files_before
        raise KeyError
    assert set(scratch.rglob("*.parquet")) == files_before and source_df.count() == 5


def test_shuffle_files_are_deleted_after_materialization(spark):
    local_dir = Path(
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()[0]
    )
    files_before = set(local_dir.rglob("shuffle_*"))
    shuffled_df = spark.range(1000).repartition(2, "id")
    materialize_sequentially(shuffled_df)
    deadline = time.monotonic() + 10
    while (
        remaining := set(local_dir.rglob("shuffle_*")) - files_before
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not remaining
