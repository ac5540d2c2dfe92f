"""Test quality metrics against pure Python and the classifier on held-out texts. Junk is synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import documents, generate_text
from tests.support import get_data_dir
from tickloom.llm import queries
from tickloom.llm.datasets import join_labels
from tickloom.llm.logistic import fit_calibration, sigmoid
from tickloom.llm.quality import fit_quality_model, score_quality

EXAMPLES_SCHEMA = "text string, label int"
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text):
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


@pytest.fixture(scope="module")
def model(spark):
    positives = [(generate_text(n, 40), 1) for n in range(40)]
    negatives = [(generate_text(n, 40).replace(" ", "!! "), 0) for n in range(15)]
    edge_cases = [(None, 1), ("", 0), ("unlabelled", None), *negatives[:1] * 30]
    return fit_quality_model(
        documents(spark, positives + negatives + edge_cases, EXAMPLES_SCHEMA)
    )


def test_counts_match_reference_on_edge_cases(spark, model):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "a ",
        "b\t",
        "\n",
        "\r\n",
        "é#\xa0",
        "<|> ",
    ]
    repeated = "1 2 3 4 5 6 7 8 9 " * 2
    texts = [
        None,
        "",
        "\n \n \n",
        "a " * 8,
        "a " * 9,
        generate_text(0, 19),
        generate_text(0, 20),
        generate_text(0, 20),
    ]
    texts += [
        repeated + generate_text(0, 42),
        repeated + generate_text(0, 41),
        f"{generate_text(1, 60_000)} {generate_text(1, 8)}",
    ]
    texts += ["".join(rng.choices(fragments, k=n)) for n in range(200)]
    scored_df = score_quality(documents(spark, enumerate(texts)), model).orderBy(
        "doc_id"
    )
    assert scored_df.select(*COUNT_COLUMNS).collect() == [
        reference_counts(text or "") for text in texts
    ]
    assert scored_df.where(
        "kept AND base_failed OR NOT quality BETWEEN 0 AND 1"
    ).isEmpty()


def test_detects_low_quality_content_at_end_of_long_text(spark, model):
    prefix = generate_text(100, 3000)
    rows = [
        (None, prefix),
        (1, prefix + generate_text(101, 20_000).replace(" ", "!! ")),
    ]
    scored_df = score_quality(documents(spark, rows), model).orderBy("doc_id")
    assert scored_df.select("base_failed", "kept").collect() == [
        (False, True),
        (False, False),
    ]


def test_held_out_accuracy_and_calibration_on_sample_corpus(spark):
    data_dir = get_data_dir("sf0.01")
    docs, labels_df = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(
        join_labels(docs, labels_df.where("doc_id % 3 > 0"), "quality")
    )
    scored_df = score_quality(
        join_labels(docs, labels_df.where("doc_id % 3 = 0"), "quality"), model
    )
    assert (
        scored_df.selectExpr(
            "avg(int(kept = (label = 1 AND NOT base_failed)))"
        ).first()[0]
        > 0.97
    )
    assert abs(scored_df.selectExpr("avg(quality - label)").first()[0]) < 0.06
    assert 750 < queries.document_quality(spark, data_dir).where("kept").count() < 900


@pytest.mark.parametrize(
    "rows, kept", [([], True), ([("good", 1)], True), ([("bad", 0)], False)]
)
def test_model_trained_with_missing_classes(spark, rows, kept):
    model = fit_quality_model(documents(spark, rows, EXAMPLES_SCHEMA))
    assert (
        score_quality(documents(spark, [(1, generate_text(0, 30))]), model).first().kept
        == kept
    )
    assert score_quality(documents(spark, []), model).collect() == []


def test_calibration_recovers_true_slope_and_intercept():
    rng = np.random.default_rng(0)
    scores = rng.normal(0, 0.01, 20_000)
    labels = rng.random(len(scores)) < sigmoid(300 * scores - 1)
    calibration = fit_calibration(scores, labels, np.ones(len(scores)))
    assert (calibration.slope, calibration.intercept) == pytest.approx(
        (300, -1), rel=0.06
    )
