"""Document language identification with a byte-level recurrent network."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import gru
from tickloom.llm.batches import (
    annotate_texts,
    mark_run_starts,
    flatten_bytes,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from tickloom.llm.datasets import SampleLimits, collect_training_sample

UNDETERMINED = "und"

# Texts are split into consecutive windows of this many bytes, for both training and inference.
_WINDOW_BYTES = 64
# Windows per inference batch, sized to keep their hidden states in the CPU cache.
_INFERENCE_BATCH_SIZE = 1024
_TRAINING_BATCH_SIZE = 96


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label of each class."""

    languages: list[str]
    weights: gru.Weights

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's most likely language and its mean probability over all bytes."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        windows, counts = _split_into_windows(texts)
        sums = np.zeros((len(windows), len(self.languages)))
        for batch_slice, probs in self._read(windows):
            sums[batch_slice] = probs.sum(axis=0).T
        pooled = segment_sums(sums, counts)
        has_letter = _has_letter(texts)
        labels = np.where(has_letter, pooled.argmax(axis=1), len(self.languages))
        scores = has_letter * pooled.max(axis=1) / np.maximum(pooled.sum(axis=1), 0.5)
        return pa.array([*self.languages, UNDETERMINED]).take(labels), scores

    def segment(self, texts: pa.Array, radius: int) -> pa.Array:
        """Split each text into spans of characters with the same most likely language."""
        texts = pc.if_else(_has_letter(texts) & bool(self.languages), texts, "")
        (data, offsets), windows = flatten_bytes(texts), _split_into_windows(texts)[0]
        byte_probs = np.zeros((len(self.languages), *windows.shape), np.float32)
        for batch_slice, probs in self._read(windows):
            byte_probs[:, batch_slice] = probs.transpose(1, 2, 0)
        char_counts = pc.utf8_length(texts).to_numpy()
        char_starts = np.flatnonzero(data >> 6 != 0b10)
        rows = segment_ids(char_counts)
        positions = concat_ranges(0, char_counts)
        context_starts = np.maximum(char_starts - radius, offsets[rows])
        context_ends = np.minimum(char_starts + radius + 1, offsets[rows + 1])
        labels = np.zeros(len(rows), np.int64)
        best_scores = np.zeros(len(rows))
        for language, probs in enumerate(byte_probs):
            prefix_sums = np.append(
                0, np.cumsum(probs[windows != gru.PAD], dtype=np.float64)
            )
            scores = prefix_sums[context_ends] - prefix_sums[context_starts]
            labels[scores > best_scores], best_scores = language, np.maximum(
                scores, best_scores
            )
        span_starts = np.flatnonzero(mark_run_starts(rows, labels))
        span_languages = pa.array(self.languages, pa.string()).take(labels[span_starts])
        ends = positions[span_starts] + np.diff(span_starts, append=len(rows))
        spans = pa.StructArray.from_arrays(
            [span_languages, positions[span_starts], ends], ["lang", "start", "end"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(span_starts, lengths_to_offsets(char_counts)), spans
        )

    def _read(self, windows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each inference batch's slice and probabilities by position, language and window."""
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            batch_slice = slice(start, start + _INFERENCE_BATCH_SIZE)
            symbols = windows[batch_slice].T.astype(np.intp, order="C")
            yield batch_slice, gru.probabilities(self.weights, symbols)


def fit_language_model(
    docs: DataFrame,
    limits: SampleLimits = SampleLimits(),
    units: int = 16,
    steps: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns of a sample bounded by ``limits``.

    Every byte takes its text's label, and training windows are balanced across languages. Rows
    without text or language are skipped and duplicates count once. Increase ``units`` and ``steps``
    when training on many languages.
    """
    sample = collect_training_sample(
        docs.select("text", F.col("lang").alias("label")), limits
    )
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    weights = gru.init_weights(units, len(languages), rng)
    if len(languages) > 1:
        batches = _sample_training_batches(sample["text"].combine_chunks(), labels, rng)
        gru.train(weights, batches, np.linspace(0.04, 0.004, steps).tolist())
    return LanguageModel(languages.tolist(), weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1) to every row, based only on its full text.

    A text that is null or has no letters gets ``und`` and 0, as do all texts if the model had no
    training examples. Ties go to the first language in code point order.
    """
    return annotate_texts(docs, "lang_pred string, score double", model.predict)


def detect_language_spans(
    docs: DataFrame, model: LanguageModel, radius: int = 48
) -> DataFrame:
    """Add a ``lang_spans`` column that segments each row's text by language.

    A span has ``lang``, ``start`` and an exclusive ``end``, as zero-based code point offsets. Spans
    cover the text in order. Each character gets the most likely language over the bytes within
    ``radius`` of it, with ties going to the first language. A text has no spans if it is null, has
    no letters, or the model had no training examples. Duplicate rows get the same spans.
    """
    schema = "lang_spans array<struct<lang: string, start: long, end: long>>"
    return annotate_texts(docs, schema, lambda texts: [model.segment(texts, radius)])


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose detected language scores at least ``min_score``, and set ``lang`` to it."""
    predictions = identify_languages(
        docs.select(F.struct("*").alias("row"), "text"), model
    )
    confident = predictions.where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )
    relabelled = F.col("row").withField("lang", F.col("lang_pred"))
    return confident.select(relabelled.alias("row")).select("row.*")


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes as one padded window per row, and the number of windows per text."""
    data, offsets = flatten_bytes(texts)
    lengths = np.diff(offsets)
    counts = -(-lengths // _WINDOW_BYTES)
    non_padding = (
        np.arange(_WINDOW_BYTES)
        < (lengths[segment_ids(counts)] - concat_ranges(0, counts) * _WINDOW_BYTES)[
            :, None
        ]
    )
    windows = np.full(non_padding.shape, gru.PAD, np.uint16)
    windows[non_padding] = data
    return windows, counts


def _sample_training_batches(
    texts: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches indefinitely, sampling a language, text and window for each example."""
    windows, counts = _split_into_windows(texts)
    offsets = lengths_to_offsets(counts)
    sample_weights = 1 / np.bincount(labels)[labels]
    while True:
        rows = rng.choice(
            len(labels), _TRAINING_BATCH_SIZE, p=sample_weights / sample_weights.sum()
        )
        sampled_windows = windows[offsets[rows] + rng.integers(counts[rows])]
        yield sampled_windows.T.astype(np.intp, order="C"), labels[rows]
