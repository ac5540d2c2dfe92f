"""Document quality scoring with count-based heuristics and a classifier on hashed n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    TokenizedTexts,
    annotate_texts,
    mark_run_starts,
    flatten_bytes,
    hash_ngrams,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
    splitmix64,
    slice_texts,
)
from tickloom.llm.datasets import SampleLimits, collect_training_sample
from tickloom.llm.logistic import (
    Calibration,
    fit_calibration,
    log_losses,
    minimize,
    sigmoid,
)

_WORD_NGRAMS = (1, 2)
_CHARACTER_NGRAMS = (2, 3)
_FEATURE_BITS = 18
_SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class QualityThresholds:
    """Quality filter thresholds. Repetition is measured on n-grams of ``repeat_window`` words."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    min_probability: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on the relative frequencies of hashed word and character n-grams."""

    weights: np.ndarray
    calibration: Calibration

    def probabilities(self, texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
        """Return the calibrated probability that each text is high quality."""
        margins = sum(
            segment_sums(self.weights[features], counts) / np.maximum(counts, 1)
            for features, counts in _extract_features(texts, words)
        )
        return self.calibration(margins)


def fit_quality_model(
    examples: DataFrame, limits: SampleLimits = SampleLimits(), penalty: float = 0.01
) -> QualityModel:
    """Train on ``text`` and ``label`` (1 is high quality, otherwise low), sampled to ``limits``.

    The weights are fitted on 80% of each class with an L2 ``penalty``. The remaining 20% is held
    out to calibrate the model to the class proportions of the full dataset, provided each class has
    at least five texts. Rows with a missing text or label are skipped, and duplicates count once.
    If either class is missing, the model predicts a constant probability: above 0.5 with only
    positive examples, below 0.5 with only negative examples, and 0.5 with no examples.
    """
    labelled = examples.select(
        F.make_valid_utf8("text").alias("text"),
        (F.col("label").cast("int") == 1).alias("label"),
    )
    sample = collect_training_sample(labelled, limits).sort_by("label")
    texts = sample["text"].combine_chunks()
    labels = sample["label"].to_numpy().astype(bool)
    class_counts = np.bincount(labels, minlength=2)
    if not class_counts.all():
        log_odds = np.log((class_counts[1] + 1) / (class_counts[0] + 1))
        return QualityModel(
            np.zeros(2**_FEATURE_BITS, np.float32), Calibration(0.0, log_odds)
        )
    held_out = (concat_ranges(0, class_counts) % 5 == 4) & (class_counts.min() >= 5)
    weights, intercept = _fit_logistic_regression(
        _SparseFeatureMatrix(texts.filter(~held_out)), labels[~held_out], penalty
    )
    calibration = Calibration(1.0, intercept)
    if held_out.any():
        sample_weights = (
            sample["population"].to_numpy() / np.repeat(class_counts, class_counts)
        )[held_out]
        margins = _SparseFeatureMatrix(texts.filter(held_out)).times(weights)
        calibration = fit_calibration(
            margins, labels[held_out], sample_weights / sample_weights.mean()
        )
    return QualityModel(weights.astype(np.float32), calibration)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add full-text statistics, a ``quality`` score from 0 to 1 and filter flags to each row.

    The statistics are ``n_words``, ``word_chars``, ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words``. A text
    with too few words or too many repeated words is flagged ``base_failed``. Other texts are
    ``kept`` if their quality meets the threshold. Null text is treated as empty, so it fails. Rows
    are scored independently, including duplicates.
    """

    def score_batch(texts: pa.Array) -> tuple:
        words, (data, offsets) = TokenizedTexts(texts), flatten_bytes(texts)
        word_chars = segment_sums(
            pc.utf8_length(words.vocabulary).to_numpy()[words.ids], words.counts
        )
        symbol_positions = np.flatnonzero(
            np.logical_or.reduce([data == symbol for symbol in _SYMBOLS])
        )
        repeat_counts = _count_repeated_words(words, thresholds.repeat_window)
        base_failed = (words.counts < thresholds.min_words) | (
            100 * repeat_counts > thresholds.max_repeat_percent * words.counts
        )
        quality = model.probabilities(texts, words)
        counts = (
            words.counts,
            word_chars,
            np.diff(np.searchsorted(symbol_positions, offsets)),
        )
        passes_filter = ~base_failed & (quality >= thresholds.min_probability)
        return (
            *counts,
            _count_duplicate_lines(texts),
            repeat_counts,
            base_failed,
            passes_filter,
            quality,
        )

    schema = """n_words long, word_chars long, n_symbols long, n_dup_lines long,
        n_repeat_words long, base_failed boolean, kept boolean, quality double"""
    return annotate_texts(docs, schema, score_batch)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten().dictionary_encode()
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy() > 0
    )
    line_ids = lines.indices.to_numpy()
    packed_keys = np.sort(
        (segment_ids(lines_per_text.value_lengths().to_numpy()) << 32 | line_ids)[
            has_word[line_ids]
        ]
    )
    return np.bincount(
        packed_keys[~mark_run_starts(packed_keys)] >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: TokenizedTexts, window: int) -> np.ndarray:
    """Count the words covered by n-grams that repeat within the same text.

    Candidates are found by hash, then compared word by word to rule out collisions.
    """
    hashes, counts = hash_ngrams(splitmix64(words.ids + 1), words.counts, window)
    row_ids = segment_ids(counts)
    candidates = _find_duplicate_indices(hashes ^ splitmix64(row_ids))
    starts = concat_ranges(words.offsets[:-1], counts)[candidates]
    starts = starts[
        _find_duplicate_indices(
            row_ids[candidates], *(words.ids[starts + k] for k in range(window))
        )
    ]
    is_repeated = np.zeros(len(words.ids), bool)
    for offset in range(window):
        is_repeated[starts + offset] = True
    return segment_sums(is_repeated, words.counts)


def _find_duplicate_indices(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicated rows, including their first occurrences."""
    order = np.lexsort(columns) if len(columns) > 1 else np.argsort(columns[0])
    is_run_start = mark_run_starts(*(column[order] for column in columns))
    return order[~(is_run_start & np.roll(is_run_start, -1))]


def _extract_features(
    texts: pa.Array, words: TokenizedTexts
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the flattened feature indices and per-text counts for each n-gram type."""
    code_points = np.frombuffer(
        str(flatten_bytes(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    for tokens, lengths, ngram_sizes in (
        (words.hashes(), words.counts, _WORD_NGRAMS),
        (code_points, pc.utf8_length(texts).to_numpy(), _CHARACTER_NGRAMS),
    ):
        for n in ngram_sizes:
            hashes, counts = hash_ngrams(tokens, lengths, n)
            hashes *= np.uint64(0xD6E8FEB86659FD93)
            hashes >>= 64 - _FEATURE_BITS
            yield hashes.view(np.int64), counts


class _SparseFeatureMatrix:
    """Sparse text-by-feature matrix, stored in row blocks."""

    def __init__(self, texts: pa.Array):
        self._rows, self._parts = len(texts), []
        batches = list(slice_texts(texts, 2**19))
        for row_offset, batch in zip(
            lengths_to_offsets([len(batch) for batch in batches]), batches
        ):
            for features, counts in _extract_features(batch, TokenizedTexts(batch)):
                packed_keys, term_counts = np.unique(
                    segment_ids(counts) << 32 | features, return_counts=True
                )
                lengths = np.bincount(packed_keys >> 32, minlength=len(batch))
                values = (term_counts / np.repeat(counts, lengths)).astype(np.float32)
                rows = slice(row_offset, row_offset + len(batch))
                self._parts.append(
                    (rows, lengths, packed_keys.astype(np.int32), values)
                )

    def times(self, weights: np.ndarray) -> np.ndarray:
        margins = np.zeros(self._rows)
        for rows, lengths, features, values in self._parts:
            margins[rows] += segment_sums(weights.take(features) * values, lengths)
        return margins

    def transposed_times(self, residuals: np.ndarray) -> np.ndarray:
        gradient = np.zeros(2**_FEATURE_BITS)
        for rows, lengths, features, values in self._parts:
            np.add.at(gradient, features, np.repeat(residuals[rows], lengths) * values)
        return gradient


def _fit_logistic_regression(
    features: _SparseFeatureMatrix, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters[:-1]
        margins = features.times(weights) + parameters[-1]
        residuals = sigmoid(margins) - labels
        loss = log_losses(margins, labels).sum() + penalty / 2 * (weights @ weights)
        return loss, np.append(
            features.transposed_times(residuals) + penalty * weights, residuals.sum()
        )

    fitted = minimize(objective, 2**_FEATURE_BITS + 1, tolerance=1e-4)
    return fitted[:-1], float(fitted[-1])
