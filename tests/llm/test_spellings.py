"""Tests for locating and hashing word spans in place. Edge-case texts and bytes are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tickloom.llm.batches import TokenizedTexts
from tickloom.llm.spellings import WordSpans, hash_spans


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
@pytest.mark.parametrize(
    "texts",
    [
        [""],
        ["a", "b"],
        ["", " \n", "a\tb\vc\fd\re ", "x\0y\x08\x0e\x1f", "é\xa0ü 語", ""],
    ],
)
def test_word_spans_split_on_ascii_whitespace(texts, kind):
    texts = pa.array(["left out", *texts], kind)[1:]
    spans = WordSpans(texts)
    tokenized = TokenizedTexts(texts)
    assert spans.counts.tolist() == tokenized.counts.tolist()
    words = spans.take(np.arange(len(spans.starts)))
    assert words.to_pylist() == tokenized.vocabulary.take(tokenized.ids).to_pylist()


def test_hash_spans_matches_xxhash_across_span_lengths():
    data = np.random.default_rng(0).integers(256, size=4039, dtype=np.uint8)
    starts = np.arange(4001)
    ends = starts + (starts - 1) % 40
    expected = [
        xxhash.xxh3_64_intdigest(data[start:end]) for start, end in zip(starts, ends)
    ]
    assert hash_spans(data, starts, ends).tolist() == expected
