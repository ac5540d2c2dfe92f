"""Tests for suffix arrays and substring deduplication against brute-force references."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, replace_words, generate_text
from tests.support import get_data_dir
from tickloom.llm import queries
from tickloom.llm.substring_dedup import (
    drop_repeated_passages,
    remove_duplicate_substrings,
)
from tickloom.llm.suffix_array import compute_permuted_lcp, build_suffix_array


def reference_duplicate_substrings(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        data[i : i + length] for _, data in texts for i in range(len(data))
    )
    for doc_id, data in texts:
        mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                mask[i : i + length] = b"x" * length
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        yield doc_id, len(data), tuple(
            run.span() for run in re.finditer(b"x+", mask)
        ), deduplicated


def reference_duplicate_passages(rows, length):
    texts = [tuple((text or "").encode().split()) for _, text in rows]
    window_counts = Counter(
        words[i : i + length] for words in texts for i in range(len(words))
    )
    for words in texts:
        mask = bytearray(len(words))
        for i in range(len(words) - length + 1):
            if window_counts[words[i : i + length]] > 1:
                mask[i : i + length] = b"x" * length
        yield tuple(run.span() for run in re.finditer(b"x+", mask))


@settings(deadline=None)
@given(st.binary() | st.lists(st.sampled_from([0, 1, 255]), max_size=300).map(bytes))
@example(b"ab" * 300 + b"a" * 300)
@example(generate_text(0, 900).encode() * 2)
def test_suffix_array_and_lcp_match_reference_for_bytes(data):
    symbols = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(symbols)
    assert suffix_array.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
    pairs = zip([len(data), *suffix_array], suffix_array)
    expected_lcp = [len(os.path.commonprefix([data[a:], data[b:]])) for a, b in pairs]
    assert (
        compute_permuted_lcp(symbols, suffix_array)[suffix_array].tolist()
        == expected_lcp
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1, 256, 257, 65_536]), max_size=300))
@example([1, 257] * 300 + [1] * 301)
def test_suffix_array_and_lcp_match_reference_for_word_ids(ids):
    symbols = np.array(ids, np.int32)
    suffix_array = build_suffix_array(symbols)
    assert suffix_array.tolist() == sorted(range(len(ids)), key=lambda i: ids[i:])
    pairs = zip([len(ids), *suffix_array], suffix_array)
    expected_lcp = [len(os.path.commonprefix([ids[a:], ids[b:]])) for a, b in pairs]
    assert (
        compute_permuted_lcp(symbols, suffix_array)[suffix_array].tolist()
        == expected_lcp
    )


@pytest.mark.parametrize("length, shard_bytes", [(400, 2**21), (40, 150), (5, 2**21)])
def test_removed_substrings_match_reference(spark, length, shard_bytes, busy_keys):
    rng = random.Random(0)
    passage = generate_text(0, 120, "cc")
    long_text = generate_text(1, 15_000)
    exact_length, too_short = (
        "".join(rng.choices("ABCDEFGH", k=length - delta)) for delta in (0, 1)
    )
    text_to_split = generate_text(2, 200)[:length]
    texts = [
        *(None, "", "a" * 9000, "ab" * (length // 2) + "a", "c" * length, "é" * length),
        *(
            long_text,
            replace_words(long_text[50_000:56_000], 0, 9),
            f"{generate_text(3, 90)} | {generate_text(3, 90)}",
        ),
        *(f"<{exact_length}>", f"[{exact_length}]", f"<{too_short}>", f"[{too_short}]"),
        *(text_to_split, text_to_split[: length // 2], text_to_split[length // 2 :]),
        *(
            f"{generate_text(seed, seed % 70)} {passage} {generate_text(-seed, 9)}"
            for seed in range(10, 40)
        ),
    ]
    rows = [
        *enumerate(texts),
        *[(99, generate_text(5, 90))] * 2,
        (99, generate_text(6, 90)),
        (None, passage),
    ]
    results = remove_duplicate_substrings(
        documents(spark, rows), length, shard_bytes
    ).collect()
    actual = Counter(
        (*row[:2], tuple(map(tuple, row.removed)), row.kept) for row in results
    )
    assert actual == Counter(reference_duplicate_substrings(rows, length))


def test_repeated_passages_query_matches_reference_on_sample_corpus(spark):
    data_dir = get_data_dir("sf0.001")
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    word_counts = [
        sum(end - start for start, end in spans)
        for spans in reference_duplicate_passages(rows, 51)
    ]
    assert sorted(queries.repeated_passages(spark, data_dir).collect()) == sorted(
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
            n_words,
        )
        for (doc_id, size, spans, deduplicated), n_words in zip(
            reference_duplicate_substrings(rows, 400), word_counts
        )
    )


def test_passages_over_fifty_short_words_are_reported_but_not_removed(spark, tmp_path):
    over_limit, at_limit = (
        " ".join(f"{prefix}{n}" for n in range(k))
        for prefix, k in (("a", 51), ("b", 50))
    )
    texts = [
        f"one {over_limit} two",
        f"three {over_limit}",
        over_limit.replace(" ", "\n"),
        at_limit,
        f"{at_limit} four",
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    results = (
        queries.repeated_passages(spark, str(tmp_path)).orderBy("doc_id").collect()
    )
    assert [row.n_removed for row in results] == [0] * 5
    assert [row.n_passage_words for row in results] == [51, 51, 51, 0, 0]


@pytest.mark.parametrize("words, shard_bytes", [(51, 2**21), (17, 150), (2, 2**21)])
def test_reported_passages_match_reference(spark, words, shard_bytes, busy_keys):
    passage = generate_text(0, 60, "cc")
    long_text = generate_text(1, 5000)
    tokens = generate_text(2, words).split()
    texts = [
        *(
            None,
            "",
            " " * 500,
            "x" * 500,
            "a " * 5000,
            "b " * words,
            "c " * (words + 1),
        ),
        *(
            long_text,
            replace_words(long_text[9000:15_000], 0, 9),
            f"{generate_text(3, 55)} | {generate_text(3, 55)}",
        ),
        *(
            sep + passage.replace(" ", sep)
            for sep in ("\t", "\r\n", "\v\f ", "\x1c", "\xa0")
        ),
        *map(" ".join, (tokens, tokens[: words // 2], tokens[words // 2 :])),
        *(
            f"{generate_text(seed, seed % 70)} {passage} {generate_text(-seed, 9)}"
            for seed in range(10, 40)
        ),
    ]
    rows = [
        *enumerate(texts),
        *[(99, generate_text(5, 90))] * 2,
        (99, generate_text(6, 90)),
        (None, passage),
    ]
    results = remove_duplicate_substrings(
        documents(spark, rows), 400, shard_bytes, words
    ).collect()
    actual = Counter(
        (row.doc_id, row.kept, tuple(map(tuple, row.passages))) for row in results
    )
    expected = zip(
        reference_duplicate_substrings(rows, 400),
        reference_duplicate_passages(rows, words),
    )
    assert actual == Counter(
        (doc_id, deduplicated, spans) for (doc_id, *_, deduplicated), spans in expected
    )


@pytest.mark.parametrize("texts", [[], [None, " " * 99, "x" * 99, "x" * 99]])
def test_reports_no_passages_below_word_threshold(spark, texts):
    results = remove_duplicate_substrings(
        documents(spark, enumerate(texts)), passage_words=51
    ).collect()
    assert [row.passages for row in results] == [[]] * len(texts)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_drop_repeated_passages_preserves_schema_and_utf8_boundaries(spark):
    # The accented letters share their first UTF-8 byte, so the duplicate span ends mid-character.
    cases = {
        "one:the same passageéx": "onex",
        "two:the same passageèy": "twoy",
        "alone": "alone",
    }
    cases |= {"": "", None: None, "ab" * 5000: ""}
    docs = documents(
        spark, [*[(None, "a row that comes twice")] * 2, *enumerate(cases)]
    )
    cleaned = drop_repeated_passages(docs, length=12)
    assert cleaned.dtypes == docs.dtypes
    assert [row.text for row in cleaned.orderBy("doc_id").collect()] == [
        "",
        "",
        *cases.values(),
    ]
    assert drop_repeated_passages(docs.limit(0)).collect() == []
