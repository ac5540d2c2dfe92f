"""Test that each stage's output propagates to the packed sequences. The email address is fake."""

import zlib
from collections import Counter

import corpus_pipeline
from tests.llm.corpora import documents, replace_words, generate_text
from tickloom.session import stored

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_processes_previous_stage_output(spark):
    rows = [
        (n, generate_text(n, 80, lang), lang, "web")
        for n, lang in enumerate(["aa", "bb"] * 15)
    ]
    rows += [
        rows[0],
        (40, replace_words(rows[1][1], 0, 1), "bb", "web"),
        (41, f"{generate_text(41, 30)} ann@mail.example", None, None),
        (42, None, "aa", "web"),
        (43, "12 34", "aa", "web"),
        (44, "", None, None),
        (None, generate_text(45, 9000), "aa", "web"),
    ]
    docs, results = documents(spark, rows, SCHEMA), {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stored(stage(spark, docs, ""))
        results[name] = docs.collect()
    id_counts = {
        name: Counter(row.doc_id for row in output) for name, output in results.items()
    }
    assert id_counts["language_id"] == Counter([*range(30), 0, 40, 41, None])
    assert (
        id_counts["near_dedup"] == id_counts["pii"] == Counter([*range(30), 41, None])
    )
    redacted_text = f"{generate_text(41, 30)} [EMAIL]"
    upsampled_rows = [row[:5] for row in results["mixing"] if row.doc_id == 41]
    assert upsampled_rows == [(41, redacted_text, "aa", None, len(redacted_text))] * 3
    assert (
        Counter(row.doc_id for row in results["packing"] if row.start == 0)
        == id_counts["mixing"]
    )
    assert all(row.ids_crc32 == zlib.crc32(row.ids) for row in results["packing"])


def test_empty_input(spark, tmp_path):
    documents(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
