"""Tests for the toxicity classifier and its two bigram language models. All insults are synthetic."""

from functools import partial
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import documents, generate_text
from tests.support import LARGE_SCALE_CONF, get_data_dir
from tickloom.llm import keyed, queries
from tickloom.llm.toxicity import (
    CLASSES,
    TEXT_START,
    WORD_CODES,
    fit_toxicity_model,
    score_toxicity,
    encode_words,
)
from tickloom.operators.skew import MAX_BROADCAST_BYTES
from tickloom.session import settings

EXAMPLES_SCHEMA = "text string, label int"


def make_comment(seed, first, second):
    return f"{generate_text(seed, 15)} {first} {generate_text(seed + 5000, 15)} {second} {generate_text(seed + 9000, 5)}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(make_comment(n, "get well", "lost keys"), 0) for n in range(100)]
    rows += [(generate_text(n, 40), 0) for n in range(100, 200)]
    rows += [
        (make_comment(n, "get lost", "dolt" * (n % 2)), 1) for n in range(200, 280)
    ]
    rows += [
        (None, 1),
        ("", 0),
        ("dolt", None),
        *[(make_comment(999, "dolt", "tulip"), 1)] * 30,
    ]
    return fit_toxicity_model(documents(spark, rows, EXAMPLES_SCHEMA))


class ReferenceBigramModels:
    """Dictionary-backed reference implementation of the non-toxic and toxic bigram models."""

    def __init__(self, bigrams):
        def collect_lookup(df, *keys):
            rows = df.select(*keys, *CLASSES).collect()
            return {row[: len(keys)]: np.array(row[len(keys) :]) for row in rows}

        self.pairs = collect_lookup(bigrams.pairs, "context", "word")
        self.backoffs = collect_lookup(bigrams.backoffs, "context")
        self.words = collect_lookup(bigrams.words, "word")
        self.unseen = np.array([bigrams.unseen[name] for name in CLASSES])

    def chances(self, context, word):
        backoff_probs = self.backoffs.get((context,), 1) * self.words.get(
            (word,), self.unseen
        )
        return self.pairs.get((context, word), 0) + backoff_probs

    def log_ratio(self, text):
        words = encode_words(pa.array(text.split())).tolist()
        non_toxic, toxic = np.log(
            [*map(self.chances, [TEXT_START, *words], words)]
        ).mean(axis=0)
        return toxic - non_toxic


def test_probabilities_sum_to_one_for_every_context(model):
    models = ReferenceBigramModels(model.bigrams)
    assert models.backoffs
    for (context,) in [*models.backoffs, (12345,)]:
        seen_mass = sum(models.chances(context, word) for (word,) in models.words)
        unseen_mass = (WORD_CODES - len(models.words)) * models.chances(context, None)
        assert seen_mass + unseen_mass == pytest.approx(1, abs=1e-9)


@pytest.mark.parametrize("sizes", [{}, LARGE_SCALE_CONF], ids=["broadcast", "fetched"])
def test_log_likelihood_ratio_matches_reference(spark, model, sizes):
    models = ReferenceBigramModels(model.bigrams)
    texts = [
        make_comment(1, "get lost", "Dolt!"),
        make_comment(2, "get well", "unheard"),
        generate_text(3, 9000),
        "get",
    ]
    expected = {None: None, " \n": None} | {
        text: models.log_ratio(text) for text in texts
    }
    docs = documents(
        spark, [(doc_id, text) for text in expected for doc_id in (1, 1, None)]
    )
    with settings(spark, sizes):
        scored = score_toxicity(
            docs.withColumnRenamed("salt", "shard"), model
        ).collect()
        assert score_toxicity(docs.limit(0), model).collect() == []
    assert len(scored) == 3 * len(expected)
    for row in scored:
        assert row.log_ratio == pytest.approx(expected[row.text], abs=1e-9)
        assert (row.score == 0) == (row.log_ratio is None) and row.shard == "?"


def test_model_size_scales_with_discriminative_bigrams(spark):
    insults = [f"dolt{n} oaf{n}" for n in range(300)]
    rows = [
        (f"{generate_text(n, 2)} {insult}", 1) for n, insult in enumerate(insults * 40)
    ]
    rows += [(generate_text(n, 400), 0) for n in range(800)]
    model = fit_toxicity_model(documents(spark, rows, EXAMPLES_SCHEMA))
    learned_bigrams = ReferenceBigramModels(model.bigrams).pairs
    assert (
        sum(
            tuple(encode_words(pa.array(insult.split()))) in learned_bigrams
            for insult in insults
        )
        > 270
    )


def test_non_broadcast_model_leaves_scratch_files_smaller_than_input(spark, scratch):
    rows = [(generate_text(n, 1000), n % 2) for n in range(200)]
    examples = documents(spark, rows, EXAMPLES_SCHEMA)
    with settings(spark, {MAX_BROADCAST_BYTES: 0}):
        assert score_toxicity(
            examples, fit_toxicity_model(examples)
        ).dropna().count() == len(rows)
    scratch_bytes = sum(file.stat().st_size for file in scratch.rglob("*.parquet"))
    assert 0 < scratch_bytes < sum(len(text) for text, _ in rows)


def test_non_broadcast_calibration_matches_broadcast_in_three_passes(
    spark, monkeypatch
):
    rows = [
        (make_comment(n, "dolt" * (n % 4 == 0), ""), int(n % 4 == 0))
        for n in range(120)
    ]
    examples = documents(spark, rows, EXAMPLES_SCHEMA)
    expected = fit_toxicity_model(examples).calibration
    store_spy = Mock(wraps=keyed.stored_for_now)
    small_shard_weight_sums = partial(keyed.weight_sums, shard_bytes=2**11)
    monkeypatch.setattr(keyed, "stored_for_now", store_spy)
    monkeypatch.setattr("tickloom.llm.toxicity.weight_sums", small_shard_weight_sums)
    with settings(spark, {MAX_BROADCAST_BYTES: 0}):
        actual = fit_toxicity_model(examples).calibration
    assert [len(call.args) for call in store_spy.call_args_list] == [2, 1]
    ratios = np.linspace(-3, 3, 13)
    assert actual(ratios) == pytest.approx(expected(ratios), abs=1e-9)


def test_log_ratio_matches_reference_for_long_punctuated_texts(spark, model):
    models = ReferenceBigramModels(model.bigrams)
    punctuated = (
        ". DOLT, (dolt) dolt?! «Get lost» …dolt… ¿dolt? ... do'lt doltæ É " + "dolt" * 9
    )
    texts = [
        punctuated,
        *(f"{generate_text(n, 30000)} {punctuated}" for n in range(4)),
        "dolt.",
    ]
    with settings(spark, {MAX_BROADCAST_BYTES: 0}):
        scored = score_toxicity(
            documents(spark, [*enumerate(texts)]).coalesce(1), model
        )
        ratios = [row.log_ratio for row in scored.sort("doc_id").collect()]
    assert ratios == pytest.approx([*map(models.log_ratio, texts)], abs=1e-9)


def test_flags_toxic_terms_but_not_words_seen_only_in_duplicates(spark, model):
    expected_labels = {
        make_comment(301, "DOLT!", ""): True,
        make_comment(302, "get lost", ""): True,
        generate_text(1, 3000) + f" {make_comment(303, 'dolt', 'dolt')}" * 500: True,
        make_comment(304, "get well", "lost keys"): False,
        make_comment(305, "tulip", "unheard"): False,
    }
    rows = [*enumerate(expected_labels), (None, None), (None, ""), (None, "")]
    scores = [
        row.score
        for row in score_toxicity(documents(spark, rows), model)
        .sort("doc_id")
        .collect()
    ]
    assert scores[:3] == [0, 0, 0] and max(scores) <= 1
    assert [score >= 0.5 for score in scores[3:]] == list(expected_labels.values())


def test_learns_toxic_phrase_of_non_toxic_words_from_distinct_texts(spark):
    rows = [(make_comment(n, "go and see", "batteries die"), 0) for n in range(200)]
    rows += [
        (make_comment(n, "go and die", "batteries die") + " go and see", 1)
        for n in range(200, 280)
    ]
    model = fit_toxicity_model(documents(spark, rows, EXAMPLES_SCHEMA))
    texts = [
        make_comment(300, phrase, "go and see")
        for phrase in ("go and die", "batteries die")
    ]
    scored = score_toxicity(documents(spark, [*enumerate(texts)]), model)
    toxic, non_toxic = scored.sort("doc_id").collect()
    assert toxic.score > 0.9 and non_toxic.score < 0.1


def test_single_occurrence_of_word_or_bigram_is_weak_evidence(spark):
    rows = [(generate_text(n, 40), n % 2) for n in range(40)]
    rows += [
        ("oaf", 1),
        ("dear", 0),
        ("go away", 1),
        ("go on", 0),
        ("far away", 0),
        ("so on", 1),
    ]
    bigrams = fit_toxicity_model(documents(spark, rows, EXAMPLES_SCHEMA)).bigrams
    log_ratio = ReferenceBigramModels(bigrams).log_ratio
    assert (
        log_ratio("you dear") + 1e-4
        < log_ratio("you unheard")
        < log_ratio("you oaf") - 1e-4
    )
    assert 1e-4 < log_ratio("go away") - log_ratio("go on") < 0.1


def test_detects_rare_insult_variants_by_stem(spark):
    rows = [(make_comment(n, f"doltish{n}", ""), 1) for n in range(60)]
    rows += [(make_comment(n, "doltish", ""), 1) for n in range(60, 160)]
    rows += [(make_comment(n, f"kindly{n}", ""), 0) for n in range(200, 600)]
    model = fit_toxicity_model(documents(spark, rows, EXAMPLES_SCHEMA))
    docs = documents(
        spark,
        [
            (1, make_comment(700, "doltish7", "")),
            (2, make_comment(700, "kindly207", "")),
        ],
    )
    scored = score_toxicity(docs, model).sort("doc_id").collect()
    assert [row.score >= 0.5 for row in scored] == [True, False]


def test_held_out_precision_and_recall_on_sample_corpus(spark):
    data_dir = get_data_dir("sf0.1")
    labels = queries.read_table(spark, data_dir, "labels")
    predictions = (
        queries.document_toxicity(spark, data_dir)
        .where("held_out")
        .join(labels, "doc_id")
    )
    true_positives, predicted_positives, actual_positives = predictions.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives >= 0.9 * actual_positives > 0
        and true_positives >= 0.9 * predicted_positives
    )


@pytest.mark.parametrize(
    "rows, toxic", [([], False), ([("kind", 0)], False), ([("dolt", 1)], True)]
)
def test_handles_missing_classes_in_training_data(spark, rows, toxic):
    model = fit_toxicity_model(documents(spark, rows, EXAMPLES_SCHEMA))
    assert (
        score_toxicity(documents(spark, [(1, "word")]), model).first().score >= 0.5
    ) == toxic
    assert score_toxicity(documents(spark, []), model).collect() == []
