"""Test the GRU language classifier's gradients and its accuracy on held-out texts."""

import numpy as np
import pytest

from tests.llm.corpora import SYLLABLES, documents, generate_text
from tests.support import get_data_dir
from tickloom.llm import gru, queries
from tickloom.llm.datasets import SampleLimits, collect_training_sample
from tickloom.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
    detect_language_spans,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 30, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    rows += [(90, None, "dd"), (91, "unlabelled", None), *rows[:1] * 50]
    return fit_language_model(documents(spark, rows), steps=40)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = tuple(param.astype(float) for param in gru.init_weights(3, 2, rng))
    symbols = rng.integers(0, 5, (7, 4))
    labels = np.array([0, 1, 1, 0])
    symbols[4:, 2] = gru.PAD

    def compute_loss(params):
        probs = gru.probabilities(params, symbols)[:, labels, np.arange(4)]
        return -np.log(probs[symbols != gru.PAD]).mean()

    for i, gradient in enumerate(gru.compute_gradients(weights, symbols, labels)):
        step = rng.normal(0, 1e-6, gradient.shape) * ((weights[i] != 0) | (i > 0))
        loss_plus, loss_minus = (
            compute_loss(
                [
                    param + sign * step if j == i else param
                    for j, param in enumerate(weights)
                ]
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5
        )


def test_held_out_accuracy_on_sample_corpus(spark):
    data_dir = get_data_dir("sf0.01")
    docs = queries.read_table(spark, data_dir, "documents")
    predictions_df = (
        queries.document_languages(spark, data_dir)
        .where("held_out")
        .join(docs, "doc_id")
    )
    count, accuracy = predictions_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert 200 < count < 300 and accuracy >= 0.98


def test_classifies_full_text_and_marks_text_without_letters_undetermined(spark, model):
    mixed_text = f"{generate_text(1, 3000, 'aa')} {generate_text(2, 30_000, 'cc')}"
    texts = [None, "", "12 + 3!", mixed_text, *[generate_text(99, 5, "bb")] * 2]
    docs = documents(spark, zip([None, 1, 2, 3, 4, 4], texts))
    actual = identify_languages(docs, model).orderBy("doc_id").collect()
    assert [row.lang_pred for row in actual] == ["und"] * 3 + ["cc", "bb", "bb"]
    assert [row.score for row in actual[:3]] == [0, 0, 0]
    assert all(0.7 < row.score <= 1 for row in actual[3:])
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns
    assert sorted(filtered_df.select("doc_id", "lang").collect()) == [
        (3, "cc"),
        (4, "bb"),
        (4, "bb"),
    ]


def test_spans_match_language_boundaries(spark, model):
    segments = {lang: generate_text(7, 900, lang) + " " for lang in ("cc", "aa", "bb")}
    texts = [None, "", "12 + 3!", "да", *["".join(segments.values())] * 2]
    actual = (
        detect_language_spans(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    *edge_case_spans, mixed_spans, duplicate_spans = (row.lang_spans for row in actual)
    assert (
        edge_case_spans == [[], [], [], [("cc", 0, 2)]]
        and mixed_spans == duplicate_spans
    )
    languages, starts, ends = zip(*mixed_spans)
    assert languages == tuple(segments) and (*starts, len(texts[-1])) == (0, *ends)
    assert ends == pytest.approx(np.cumsum([*map(len, segments.values())]), abs=24)


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0)), ([(1, "ka", "aa")], ("aa", 1))]
)
def test_model_trained_on_zero_or_one_language(spark, rows, expected):
    model = fit_language_model(documents(spark, rows))
    predictions_df = identify_languages(documents(spark, [(1, "word")]), model)
    assert predictions_df.select("lang_pred", "score").collect() == [expected]
    assert identify_languages(documents(spark, []), model).collect() == []
    assert detect_language_spans(predictions_df, model).first().lang_spans == [
        ("aa", 0, 4)
    ] * len(rows)
    assert detect_language_spans(documents(spark, []), model).collect() == []


def test_training_sample_is_bounded_and_includes_rare_labels(spark):
    rows = [(generate_text(n, 20), "common") for n in range(200)] + [
        ("ka", "rare"),
        ("x" * 999, "huge"),
    ]
    examples_df = documents(spark, rows, "text string, label string")
    sample = collect_training_sample(
        examples_df, SampleLimits(rows=50, text_bytes=2000)
    ).to_pylist()
    assert 1800 < sum(len(row["text"]) for row in sample) <= 2000
    assert {row["label"]: row["population"] for row in sample} == {
        "common": 200,
        "rare": 1,
    }
