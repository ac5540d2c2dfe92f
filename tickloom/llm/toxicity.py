"""Toxicity scoring by comparing Kneser-Ney language models of toxic and ordinary text.

Counts and probabilities are Spark tables with one column per class, and grow with the training set.
Only bigram counts are persisted to disk; their probabilities and weights are computed on read.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    annotate_texts,
    mark_run_starts,
    flatten_bytes,
    segment_ids,
    shard_count,
    slice_texts,
)
from tickloom.llm.keyed import (
    PASSES,
    WeightLookup,
    pack_partitions,
    sort_with_indices,
    mix_keys,
    unpack_partition,
    iter_text_chunks,
    text_digest,
    unmix_keys,
    weight_sums,
)
from tickloom.llm.logistic import Calibration, fit_calibration
from tickloom.llm.scratch import stored_for_now, materialize_sequentially
from tickloom.llm.spellings import WordSpans, hash_spans
from tickloom.operators.skew import fits_broadcast, lookup_join

CLASSES = ("ordinary", "toxic")

# Word codes are hashes of this many bits, so that a bigram fits in one integer.
WORD_BITS = 31
# Two codes are reserved: 0 means no word, and this one marks the start of a text.
TEXT_START = 1
WORD_CODES = 2**WORD_BITS - 2

_WORD_MASK = 2**WORD_BITS - 1
_PAIR_KEY = f"shiftleft(bigint(context), {WORD_BITS}) + word"
_PUNCTUATION = string.punctuation + "¡¿«»“”‘’„…"
# Lookup tables for whether a byte is a punctuation character, can start one, or can end one.
_IS_PUNCTUATION = np.isin(range(256), list(string.punctuation.encode()))
_OPENS_MARK, _CLOSES_MARK = (
    np.isin(range(256), [char.encode()[index] for char in _PUNCTUATION])
    for index in (0, -1)
)
_DISCOUNT = 0.75
# Critical value of the G-test at p = 0.001. Counts at this significance get half weight.
_HALF_WEIGHT_G_STATISTIC = 10.83
# Words that share a prefix of this many characters are treated as having the same stem.
_STEM_LENGTH = 5
# Per-word log ratios beyond this many nats are log-scaled, as only very short texts reach them.
_BASELINE_DIFFERENCE = 0.02
_SCORE_SCHEMA = "score double, log_ratio double"
# Approximate bytes of text per shard for counting bigrams. Aggregation uses as many partitions as
# there are shards.
_SHARD_BYTES = 2**22
# Scoring half of the examples per pass uses no more disk space than counting their bigrams did.
_EXAMPLE_PASSES = 2


@dataclass(frozen=True)
class BigramModels:
    """Two interpolated bigram models: P(w | v) = pairs[v, w] + backoffs[v] * words[w].

    Missing rows default to 0 for a bigram, 1 for a ``context``, and ``unseen`` for a ``word``.
    """

    pairs: DataFrame
    backoffs: DataFrame
    words: DataFrame
    unseen: dict[str, float]

    @property
    def usual_ratio(self) -> float:
        """The baseline log ratio, for words whose probabilities come only from pooled counts."""
        return math.log(self.unseen["toxic"] / self.unseen["ordinary"])


@dataclass(frozen=True)
class ToxicityModel:
    """The two bigram models, their log-ratio weights, and the calibration from ratio to score.

    Each row of ``differences`` is the ``weight`` added to the log ratio per occurrence of ``key``.
    """

    bigrams: BigramModels
    differences: DataFrame
    calibration: Calibration = Calibration()


@dataclass(frozen=True)
class _Shrinkage:
    """Estimates toxic-to-ordinary odds from class counts, with ``usual`` as the prior odds."""

    usual: float
    min_ratio: float

    def with_word_odds(self, counts: DataFrame) -> DataFrame:
        """Add ``word_odds``, shrunk towards the stem odds, which are shrunk towards the prior."""
        counts = self._shrunk(counts, "stem", F.lit(self.usual))
        # A word with a zero count is out of vocabulary, so it has no recorded stem.
        known_stem_odds = F.when(
            F.expr("word_ordinary + word_toxic > 0"), F.col("stem_odds")
        )
        counts = counts.withColumn("stem_odds", known_stem_odds.otherwise(self.usual))
        return self._shrunk(counts, "word", F.col("stem_odds"))

    def with_pair_odds(self, counts: DataFrame) -> DataFrame:
        """Add ``pair_odds``, shrunk towards ``word_odds``."""
        return self._shrunk(counts, "pair", F.col("word_odds"))

    def _shrunk(self, counts: DataFrame, level: str, prior: Column) -> DataFrame:
        """Add odds from confidence-weighted class counts, splitting the remainder by ``prior``."""
        ordinary, toxic = class_counts = [F.col(f"{level}_{c}") for c in CLASSES]
        min_odds = prior / self.min_ratio
        max_odds = prior * self.min_ratio
        clamped_odds = F.greatest(
            F.least(F.try_divide(toxic, ordinary), max_odds), min_odds
        )
        shrinkage_strength = F.exp(
            (_HALF_WEIGHT_G_STATISTIC - _g_statistic(ordinary, toxic, F.col("nearest")))
            * 0.5
        )
        weighted_counts = [
            F.col("trust") * (count - _DISCOUNT * F.least(count, F.lit(1)))
            for count in class_counts
        ]
        pooled_count = F.greatest(
            ordinary + toxic - F.expr("own_ordinary + own_toxic"), F.lit(_DISCOUNT)
        )
        odds = (F.col("own_toxic") + F.col("shared") * prior) / F.expr(
            "own_ordinary + shared"
        )
        # Use a column per step, or the expression tree would grow exponentially across levels.
        return (
            counts.withColumn("nearest", clamped_odds)
            .withColumn("trust", 1 / (1 + shrinkage_strength))
            .withColumns(
                {f"own_{c}": count for c, count in zip(CLASSES, weighted_counts)}
            )
            .withColumn("shared", pooled_count / (1 + prior))
            .select(*counts.columns, odds.alias(f"{level}_odds"))
        )


def fit_toxicity_model(examples: DataFrame, min_ratio: float = 4.0) -> ToxicityModel:
    """Fit a bigram toxicity model on rows of ``text`` and ``label`` (1 for toxic, else ordinary).

    The discounted class counts of every word and bigram are smoothly shrunk towards their backoff
    level: a bigram towards its second word, a word towards its stem, and a stem towards the pooled
    counts of both models. Shrinkage decreases with the evidence that one class uses the term over
    ``min_ratio`` times as often as the backoff level predicts. A rare phrase therefore has little
    effect on the score, while rare forms of a discriminative stem have a large effect.

    A bigram is counted once per distinct text in each class (document frequency). Exact duplicates
    and repeats within a text add nothing, while each additional text containing a phrase does.

    Words use Kneser-Ney continuation counts: each distinct bigram counts once for its second word,
    split between the classes in proportion to their counts. Unlabelled rows are skipped.
    If either class has no examples, every text scores the smoothed fraction of toxic examples,
    which is below 0.5 when there are no examples at all.
    """
    examples = examples.select("text", (F.col("label").cast("int") == 1).alias("label"))
    with stored_for_now(examples.dropna(subset="label").distinct()) as examples:
        counts, words, shrinkage = _counts(examples, min_ratio)
        model = _build_smoothed_model(counts, words, shrinkage)
        scored = _score_leave_one_out(examples, model.bigrams, counts, shrinkage)
        return replace(model, calibration=_fit_score_calibration(scored))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_passes: int = PASSES
) -> DataFrame:
    """Add a document-level ``score`` from 0 to 1 and the underlying ``log_ratio`` to every row.

    ``log_ratio`` is the toxic minus the ordinary log-likelihood, per word. Case and punctuation
    around words are ignored. A null or blank text gets a score of 0 and a null ratio. Rows are
    scored independently, including duplicates.

    If the weight table is too large to broadcast, it is joined with the texts' word and bigram
    codes in up to ``max_passes`` passes over ``docs``. More passes use less disk space but take
    longer. Both strategies produce the same scores.
    """
    baseline_log_ratio = model.bigrams.usual_ratio
    calibration = model.calibration

    def compute_scores(
        totals: np.ndarray, word_counts: np.ndarray
    ) -> tuple[pa.Array, pa.Array]:
        log_ratios = baseline_log_ratio + totals / np.maximum(word_counts, 1)
        scores = calibration(np.arcsinh(log_ratios / _BASELINE_DIFFERENCE)) * (
            word_counts > 0
        )
        return pa.array(scores), pa.array(log_ratios, mask=word_counts == 0)

    n_weights = model.differences.count()
    if fits_broadcast(model.differences, 16 * n_weights):
        table = model.differences.toArrow()
        weights = WeightLookup(table["key"].to_numpy(), table["weight"].to_numpy())
        return annotate_texts(
            docs,
            _SCORE_SCHEMA,
            lambda texts: compute_scores(*_sum_text_weights(texts, weights)),
        )

    score_columns = ["score", "log_ratio"]

    @F.arrow_udf(_SCORE_SCHEMA)
    def score_udf(totals: pa.Array, word_counts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            compute_scores(totals.to_numpy(), word_counts.to_numpy()), score_columns
        )

    sums = weight_sums(
        docs, _keys, model.differences, max_passes=max_passes, n_weights=n_weights
    )
    scores = sums.select("digest", F.inline(F.array(score_udf("total", "words"))))
    keyed_docs = docs.drop(*score_columns).withColumn("_digest", text_digest())
    return lookup_join(
        keyed_docs, scores.toDF("_digest", *score_columns), ["_digest"], "left"
    ).drop("_digest")


def encode_words(words: pa.Array, prefix_length: int | None = None) -> np.ndarray:
    """Hash each word, or its prefix, to a code, ignoring case and surrounding punctuation."""
    normalized = pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION)
    data, offsets = flatten_bytes(
        pc.utf8_slice_codeunits(normalized, 0, prefix_length)
        if prefix_length
        else normalized
    )
    return _encode_spans(data, offsets[:-1], offsets[1:])


def _encode_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = hash_spans(data, starts, ends)
    return (hashes - hashes // WORD_CODES * WORD_CODES).view(np.int64) + (
        TEXT_START + 1
    )


def _extract_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, WordSpans]:
    """Return each bigram's context code and word code, along with the word spans."""
    words = WordSpans(pc.utf8_lower(texts))
    data, starts = words.data, words.starts
    # Fast path: most punctuation is one trailing ASCII character. Other cases get a full trim.
    ends = words.ends - _IS_PUNCTUATION.take(data.take(words.ends - 1))
    word_codes = _encode_spans(data, starts, ends)
    needs_trim = _OPENS_MARK.take(data.take(starts)) | _CLOSES_MARK.take(
        data.take(ends - 1)
    )
    word_codes[needs_trim] = encode_words(words.take(np.flatnonzero(needs_trim)))
    context_codes = np.roll(word_codes, 1)
    context_codes[(np.cumsum(words.counts) - words.counts)[words.counts > 0]] = (
        TEXT_START
    )
    return context_codes, word_codes, words


def _keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all word, bigram, start and end keys, their row indices, and word counts per text."""
    context_codes, word_codes, words = _extract_bigrams(texts)
    word_counts = words.counts
    nonempty_rows = np.flatnonzero(word_counts)
    rows = segment_ids(word_counts)
    start_codes = np.full(len(nonempty_rows), TEXT_START)
    end_codes = word_codes[np.cumsum(word_counts)[nonempty_rows] - 1]
    keys = np.concatenate(
        [
            word_codes,
            context_codes << WORD_BITS | word_codes,
            start_codes,
            end_codes << WORD_BITS,
        ]
    )
    return (
        keys,
        np.concatenate([rows, rows, nonempty_rows, nonempty_rows], dtype=np.int32),
        word_counts,
    )


def _context_weights(backoffs: DataFrame) -> DataFrame:
    """Return each context's backoff log ratio as ``key`` and ``weight`` rows.

    Every word except the last is a context, so the weight is stored under the word's own key and
    cancelled by a negative weight under its end-of-text key.
    """
    return backoffs.withColumn("ratio", F.expr("ln(toxic / ordinary)")).selectExpr(
        f"stack(2, context, ratio, shiftleft(context, {WORD_BITS}), -ratio) AS (key, weight)"
    )


def _sum_text_weights(
    texts: pa.Array, weights: WeightLookup
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total key weight and word count."""
    keys, rows, word_counts = _keys(texts)
    encoded_keys = pa.array(keys).dictionary_encode()
    key_weights = weights.of(encoded_keys.dictionary.to_numpy()).take(
        encoded_keys.indices
    )
    return np.bincount(rows, key_weights, len(word_counts)), word_counts


def _counts(
    examples: DataFrame, min_ratio: float
) -> tuple[DataFrame, DataFrame, _Shrinkage]:
    """Return the bigram counts, the word counts and odds, and the shrinkage estimator.

    Bigram rows are denormalized with their word's counts and odds and their context's number of
    ``followers``, so computing their weights needs no further join.
    """
    n_partitions = shard_count(examples, _SHARD_BYTES)
    n_passes = min(PASSES, n_partitions)
    with (
        stored_for_now(_pair_counts(examples, n_partitions)) as bigrams,
        stored_for_now(
            bigrams.groupBy("context").agg(F.count("*").alias("followers"))
        ) as contexts,
    ):
        words = _word_counts(bigrams)
        total_ordinary, total_toxic = words.agg(
            *(F.sum(f"word_{c}") for c in CLASSES)
        ).first()
        shrinkage = _Shrinkage((total_toxic or 1) / (total_ordinary or 1), min_ratio)
        words = shrinkage.with_word_odds(words).drop("stem_odds")
        counts = bigrams.drop("stem").join(contexts, "context").join(words, "word")
        shards = (counts.where(F.col("word") % n_passes == n) for n in range(n_passes))
        return materialize_sequentially(*shards), words, shrinkage


def _pair_counts(examples: DataFrame, n_partitions: int) -> DataFrame:
    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_toxic in (False, True):
                class_texts = batch["text"].filter(pc.equal(batch["label"], is_toxic))
                for bigrams, counts, stems in map(
                    _count_pairs, slice_texts(class_texts, _SHARD_BYTES)
                ):
                    yield pack_partitions(
                        n_partitions,
                        bigrams,
                        uses=counts,
                        toxic=counts * is_toxic,
                        stem=stems,
                    )

    def merge_counts(partition: pa.Table) -> pa.Table:
        bigrams, counts, toxic_counts, stems = unpack_partition(
            partition, uses=np.int32, toxic=np.int32, stem=np.int32
        )
        run_starts = np.flatnonzero(mark_run_starts(bigrams))
        counts, toxic_counts = (
            np.add.reduceat(values, run_starts, dtype=np.int64)
            for values in (counts, toxic_counts)
        )
        # Bigrams take less disk space when sorted by word.
        bigrams, order = sort_with_indices(unmix_keys(bigrams[run_starts]))
        return pa.table(
            {
                "context": (bigrams & _WORD_MASK).astype(np.int32),
                "word": (bigrams >> WORD_BITS).astype(np.int32),
                "stem": np.maximum.reduceat(stems, run_starts)[order],
                "pair_ordinary": (counts - toxic_counts)[order],
                "pair_toxic": toxic_counts[order],
            }
        )

    utf8_examples = examples.withColumn("text", F.make_valid_utf8("text"))
    partial_counts = utf8_examples.mapInArrow(
        compute_partial_counts,
        "part long, key binary, uses binary, toxic binary, stem binary",
    )
    schema = "context int, word int, stem int, pair_ordinary long, pair_toxic long"
    return partial_counts.groupBy("part").applyInArrow(merge_counts, schema)


def _count_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct bigram keys with their document frequencies and stems.

    Keys are packed with the second word in the high bits, then passed through ``mix_keys``.
    """

    def encode_chunk(chunk: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        context_codes, word_codes, words = _extract_bigrams(chunk)
        stems = encode_words(words.take(np.arange(len(word_codes))), _STEM_LENGTH)
        return (
            mix_keys(word_codes << WORD_BITS | context_codes),
            stems.astype(np.int32),
            words.counts,
        )

    bigrams, stems, word_counts = map(
        np.concatenate,
        zip(*(encode_chunk(chunk) for _, chunk in iter_text_chunks(texts))),
    )
    bigrams, order = sort_with_indices(bigrams)
    run_starts = np.flatnonzero(mark_run_starts(bigrams))
    doc_freqs = np.add.reduceat(
        mark_run_starts(bigrams, segment_ids(word_counts)[order]),
        run_starts,
        dtype=np.int32,
    )
    # On a word hash collision, take the largest stem so the result is independent of input order.
    return bigrams[run_starts], doc_freqs, np.maximum.reduceat(stems[order], run_starts)


def _word_counts(bigrams: DataFrame) -> DataFrame:
    """Return each word's continuation counts and the totals for its stem."""
    bigram_count = F.col("pair_ordinary") + F.col("pair_toxic")
    continuation_counts = (
        F.sum(F.col(f"pair_{c}") / bigram_count).alias(f"word_{c}") for c in CLASSES
    )
    stem_counts = (F.sum(f"word_{c}").alias(f"stem_{c}") for c in CLASSES)
    with (
        stored_for_now(
            bigrams.groupBy("word").agg(
                F.max("stem").alias("stem"), *continuation_counts
            )
        ) as words,
        stored_for_now(words.groupBy("stem").agg(*stem_counts)) as stems,
    ):
        return materialize_sequentially(words.join(stems, "stem").drop("stem"))


def _g_statistic(ordinary: Column, toxic: Column, odds: Column) -> Column:
    """Return the G statistic for two counts under the null hypothesis of the given odds."""
    expected_ordinary = (ordinary + toxic) / (1 + odds)
    ordinary_term, toxic_term = (
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)
        for observed, expected in (
            (ordinary, expected_ordinary),
            (toxic, expected_ordinary * odds),
        )
    )
    return 2 * (ordinary_term + toxic_term)


def _class_probabilities(odds: Column | float) -> dict[str, Column | float]:
    return {"ordinary": 1 / (1 + odds), "toxic": odds / (1 + odds)}


def _build_smoothed_model(
    counts: DataFrame, words: DataFrame, shrinkage: _Shrinkage
) -> ToxicityModel:
    """Build both models and the word, context and bigram weights added to the baseline log ratio."""
    word_probs, unseen_probs = _word_probabilities(words, shrinkage.usual)
    counts = shrinkage.with_pair_odds(counts).withColumn(
        "context", F.col("context").cast("long")
    )
    # Each bigram keeps its discounted count, and the discounts form its context's backoff mass.
    discounted = F.col("pair_ordinary") + F.col("pair_toxic") - _DISCOUNT
    bigram_mass = {
        c: discounted * prob
        for c, prob in _class_probabilities(F.col("pair_odds")).items()
    }
    class_priors = _class_probabilities(shrinkage.usual)
    backoff_mass = {
        c: _DISCOUNT * class_priors[c] * F.col("followers") for c in CLASSES
    }
    sums = (
        (backoff_mass[c] + F.sum(bigram_mass[c])).alias(f"all_{c}") for c in CLASSES
    )
    totals = materialize_sequentially(counts.groupBy("context", "followers").agg(*sums))

    def normalize(mass: dict[str, Column]) -> list[Column]:
        return [(mass[c] / F.col(f"all_{c}")).alias(c) for c in CLASSES]

    bigram_models = BigramModels(
        counts.join(totals.drop("followers"), "context").select(
            "context", "word", *normalize(bigram_mass)
        ),
        totals.select("context", *normalize(backoff_mass)),
        words.withColumns(word_probs).select("word", *CLASSES),
        unseen_probs,
    )
    ordinary, toxic = (
        F.log1p(bigram_mass[c] / backoff_mass[c] / word_probs[c]) for c in CLASSES
    )
    word_weight = F.expr("ln(toxic / ordinary)") - bigram_models.usual_ratio
    weights = (
        counts.select(F.expr(_PAIR_KEY), toxic - ordinary)
        .unionAll(_context_weights(bigram_models.backoffs))
        .unionAll(bigram_models.words.select("word", word_weight))
    )
    return ToxicityModel(bigram_models, weights.toDF("key", "weight"))


def _word_probabilities(
    words: DataFrame, prior_odds: float
) -> tuple[dict[str, Column], dict[str, float]]:
    """Split continuation counts between the classes and smooth with a uniform distribution."""
    continuation_count = F.col("word_ordinary") + F.col("word_toxic")
    class_counts = {
        c: continuation_count * prob
        for c, prob in _class_probabilities(F.col("word_odds")).items()
    }
    sums = (F.zeroifnull(F.sum(class_counts[c])).alias(c) for c in CLASSES)
    totals = words.agg(F.count("*").alias("words"), *sums).first()

    smoothing_mass = _DISCOUNT * totals["words"] + 1
    word_probs, unseen_probs = {}, {}
    for c, class_prior in _class_probabilities(prior_odds).items():
        total_mass = totals[c] + class_prior * smoothing_mass
        unseen_probs[c] = class_prior * smoothing_mass / WORD_CODES / total_mass
        word_probs[c] = class_counts[c] / total_mass + unseen_probs[c]
    return word_probs, unseen_probs


def _score_leave_one_out(
    examples: DataFrame,
    bigram_models: BigramModels,
    counts: DataFrame,
    shrinkage: _Shrinkage,
) -> DataFrame:
    """Approximate leave-one-out scores by subtracting each example from its bigrams' counts.

    Otherwise an example's rare words would leak its label, which does not happen for unseen text.
    """
    context_weights = _context_weights(bigram_models.backoffs)
    bigram_count = F.col("pair_ordinary") + F.col("pair_toxic")

    def score_class(class_name: str) -> DataFrame:
        adjusted_counts = {}
        for c in CLASSES:
            adjusted_count = adjusted_counts[f"pair_{c}"] = F.col(f"pair_{c}") - int(
                c == class_name
            )
            continuation_delta = F.col(
                f"pair_{c}"
            ) / bigram_count - adjusted_count / F.greatest(bigram_count - 1, F.lit(1))
            for name in (f"word_{c}", f"stem_{c}"):
                adjusted_counts[name] = F.greatest(
                    F.col(name) - continuation_delta, F.lit(0.0)
                )
        bigrams = (
            counts.where(f"pair_{class_name} > 0")
            .withColumns(adjusted_counts)
            .drop("word_odds")
        )
        bigrams = shrinkage.with_pair_odds(shrinkage.with_word_odds(bigrams))
        bigram_weights = bigrams.select(
            F.expr(_PAIR_KEY), F.log(F.col("pair_odds") / shrinkage.usual)
        )
        texts = examples.where(F.col("label") == (class_name == "toxic"))
        n_passes = math.ceil(
            _EXAMPLE_PASSES * _class_probabilities(shrinkage.usual)[class_name]
        )
        return score_toxicity(
            texts,
            ToxicityModel(bigram_models, context_weights.unionAll(bigram_weights)),
            n_passes,
        )

    return score_class("ordinary").unionAll(score_class("toxic"))


def _fit_score_calibration(scored: DataFrame) -> Calibration:
    """Fit the calibration to a histogram of all examples' log ratios."""
    scaled_log_ratio = F.round(F.asinh(F.col("log_ratio") / _BASELINE_DIFFERENCE), 2)
    scored = scored.dropna(subset="log_ratio")
    bins = (
        scored.groupBy("label", scaled_log_ratio.alias("difference")).count().toArrow()
    )
    bins = bins.sort_by([("label", "ascending"), ("difference", "ascending")])
    is_toxic = bins["label"].to_numpy().astype(bool)
    bin_counts = bins["count"].to_numpy()
    if is_toxic.all() or not is_toxic.any():
        return Calibration(
            0.0,
            np.log(
                (bin_counts[is_toxic].sum() + 0.5) / (bin_counts[~is_toxic].sum() + 1)
            ),
        )
    return fit_calibration(bins["difference"].to_numpy(), is_toxic, bin_counts)
