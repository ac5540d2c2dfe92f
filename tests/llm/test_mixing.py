"""Test source mixing: per-source targets, block scheduling and output documents."""

from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import documents, generate_text
from tests.support import frame, collect_rows
from tickloom.llm.mixing import mix_sources

SOURCE_SIZES = {"Z": 2, "a": 150, "b": 12, "é": 30, None: 40}


@pytest.fixture(scope="module")
def rows():
    sources = [source for source, count in SOURCE_SIZES.items() for _ in range(count)]
    base_rows = [
        (n, generate_text(n, 5 + n % 60), None, source)
        for n, source in enumerate(sources)
    ]
    edge_cases = [
        (-1, None, None, "a"),
        (-2, " \n", None, "blank"),
        (-3, generate_text(0, 20_000), None, "a"),
    ]
    return base_rows + edge_cases


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(weights.values())
        over_cap = [
            source for source in weights if scale * weights[source] > 3 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 3 * sizes[source]
            del weights[source]


def test_sources_meet_targets_regardless_of_row_order(spark, rows):
    usage = collect_rows(
        mix_sources(documents(spark, rows), (5, 2, 1)).usage(), "doc_id"
    )
    sizes, sampled_words = Counter(), Counter()
    for (doc_id, text, _, source), row in zip(sorted(rows), usage, strict=True):
        assert (row["doc_id"], row["size"]) == (doc_id, len((text or "").split()))
        assert 0 <= row["taken"] <= 3 * row["size"]
        sizes[source] += row["size"]
        sampled_words[source] += row["taken"]
    targets = reference_targets(sizes)
    assert {row["source"]: row["source_size"] for row in usage} == sizes
    assert {row["source"]: row["target"] for row in usage} == pytest.approx(targets)
    assert sampled_words == pytest.approx(targets, abs=0.5)
    reordered_mix = mix_sources(
        documents(spark, rows[::-1] + rows[:9]), (5, 2, 1), block_words=7
    )
    assert collect_rows(reordered_mix.usage(), "doc_id") == usage


def test_source_count_exceeding_single_task_limit(spark, as_if_large):
    rows = [
        (n, "word " * (1 + n**3 % 97), None, f"site {n}" if n else None)
        for n in range(150)
    ]
    usage = mix_sources(documents(spark, rows), (5, 2, 1)).usage().collect()
    targets = reference_targets(
        {source: len(text.split()) for _, text, _, source in rows}
    )
    assert {row.source: row.taken for row in usage} == pytest.approx(targets, abs=0.5)


def test_blocks_are_full_and_interleaved_by_weight(spark, rows):
    weights_df = frame(
        spark, [("a", 3.0), (None, 1.0), ("b", -1.0)], "source string, weight double"
    )
    mix = mix_sources(documents(spark, rows), weights_df, share=0.25, block_words=16)
    words_by_slot = defaultdict(int)
    source_by_slot = {}
    for segment in collect_rows(mix.segments, "slot", "offset"):
        source = segment["document"]["source"]
        assert segment["offset"] == words_by_slot[segment["slot"]]
        assert source_by_slot.setdefault(segment["slot"], source) == source
        words_by_slot[segment["slot"]] += segment["length"]
    assert sum(n_words != 16 for n_words in words_by_slot.values()) <= 2
    schedule = list(source_by_slot.values())
    assert set(schedule) == {"a", None}
    assert all(
        abs(schedule[i : i + 40].count(None) - 10) <= 3
        for i in range(len(schedule) - 40)
    )


def test_output_word_counts_match_rounded_usage(spark, rows):
    docs = documents(spark, [*rows, rows[0], (None, "one two", None, "Z")])
    mix = mix_sources(docs, (5, 2, 1))
    mixed_df = mix.documents(docs)
    word_counts = Counter()
    assert mixed_df.columns == docs.columns
    for doc_id, text in mixed_df.select("doc_id", "text").collect():
        word_counts[doc_id] += len(text.split())
    usage = mix.usage().where("taken > 0").select("doc_id", "taken", "size").collect()
    assert word_counts == Counter(
        {key: int(taken / size + 0.5) * size for key, taken, size in usage}
    )
    assert word_counts[None] == 6


@pytest.mark.parametrize("share, taken", [(0.24, 2), (0.26, 3), (1.26, 13)])
def test_sampling_rounds_to_whole_documents(spark, share, taken):
    texts = {n: generate_text(n, 10) + "\n" for n in range(10)}
    docs = documents(spark, [*texts.items()])
    actual = mix_sources(docs, (1,), share=share).documents(docs).collect()
    assert [row.text for row in actual] == [texts[row.doc_id] for row in actual]
    assert len(actual) == taken


def test_single_epoch_blocks_reconstruct_input_texts(spark, rows):
    texts = {doc_id: text for doc_id, text, _, _ in rows} | {None: "\n é\t😀  x\r\ny "}
    docs = documents(spark, [*texts.items()] * 2)
    blocks = collect_rows(mix_sources(docs, (1,), block_words=16).blocks(docs), "slot")
    reconstructed = defaultdict(str)
    for block in blocks:
        assert len(" ".join(block["texts"]).split()) == block["n_words"]
        for doc_id, text in zip(block["doc_ids"], block["texts"], strict=True):
            reconstructed[doc_id] += text
    assert {block["n_words"] for block in blocks[:-1]} == {16}
    assert reconstructed == {
        key: text.rstrip() for key, text in texts.items() if text and text.strip()
    }


@pytest.mark.parametrize("blank", [[], [(1, None), (2, "")]])
def test_empty_or_blank_corpus_produces_no_blocks(spark, blank):
    docs = documents(spark, blank)
    mix = mix_sources(docs, (1,))
    assert mix.usage().select("target", "taken").collect() == [(0, 0)] * len(blank)
    assert mix.blocks(docs).isEmpty()
