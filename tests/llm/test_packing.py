"""Test that packing round-trips exactly and that its segment tree matches a linear search."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import documents, generate_text
from tests.support import get_data_dir, collect_rows
from tickloom.llm import packing, queries


def reference_pieces(rows, tokenizer_path, window):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(ids), window):
            piece = ids[start : start + window]
            yield doc_id, start, len(piece), len(ids), piece.tobytes()


def sequence_lengths(pieces, window):
    lengths = Counter()
    for piece in pieces:
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    assert max(lengths.values()) <= window
    return list(lengths.values())


@given(st.integers(1, 20), st.lists(st.integers(0, 99)))
def test_best_fit_minimizes_remaining_capacity(window, draws):
    lengths = [draw % window + 1 for draw in draws]
    capacities = defaultdict(lambda: window)
    for length, sequence_id, offset in zip(
        lengths, *packing.pack_best_fit(lengths, window)
    ):
        best_fit = min(
            (free for free in capacities.values() if free >= length), default=window
        )
        assert capacities[sequence_id] == best_fit == window - offset
        capacities[sequence_id] -= length


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_each_token_is_packed_exactly_once(spark, as_if_large, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(0)
    fragments = [*" \t\n\x0b\xa0 ́eÉİΣ😀7.", "'s", "<|endoftext|>", "word"]
    texts = [None, "", " \n", "\xa0", generate_text(0, 20_000), "a " * 47, "a " * 48]
    texts += ["".join(rng.choices(fragments, k=n)) for n in range(150)]
    rows = [*enumerate(texts), *[(7, "again")] * 70, (None, "nameless")]
    packed_df = packing.place_pieces(
        packing.tokenize_into_pieces(documents(spark, rows), path, 2, 48), 3, 48
    )
    pieces = collect_rows(packed_df, "sequence_id", "offset")
    actual = Counter(tuple(piece.values())[:5] for piece in pieces)
    assert actual == Counter(reference_pieces(rows, path, 48))
    sequences = collect_rows(
        packing.assemble_sequences(packed_df, pad_id=9, window=48), "sequence_id"
    )
    assert [row["length"] for row in sequences] == sequence_lengths(pieces, 48)
    contents = [row["ids"][: 4 * row["length"]] for row in sequences]
    assert b"".join(contents) == b"".join(piece["ids"] for piece in pieces)
    for row, content in zip(sequences, contents):
        padding = 0 if row["length"].bit_count() == 1 else 48 - row["length"]
        assert row["ids"] == content + b"\x09\0\0\0" * padding


def test_sample_corpus_packs_with_low_padding_overhead(spark):
    data_dir = get_data_dir("sf0.01")
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    pieces = collect_rows(
        queries.packed_pieces(spark, data_dir), "sequence_id", "offset"
    )
    expected = reference_pieces(rows, queries.get_tokenizer_path(), 4096)
    expected_with_crc = sorted((*piece[:4], zlib.crc32(piece[4])) for piece in expected)
    assert sorted(tuple(piece.values())[:5] for piece in pieces) == expected_with_crc
    assert np.mean(sequence_lengths(pieces, 4096)) > 0.99 * 4096


def test_empty_input(spark):
    assert (
        packing.pack_documents(
            documents(spark, []), queries.get_tokenizer_path(), 2
        ).collect()
        == []
    )
