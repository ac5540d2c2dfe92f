"""Labelled text datasets and size-limited samples for training classifiers."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.skew import lookup_join
from tickloom.session import stored


def join_labels(docs: DataFrame, labels: DataFrame, label_column: str) -> DataFrame:
    """Return ``text`` and ``label`` for the documents that have a value in ``labels[label_column]``."""
    valid_labels = (
        labels.select("doc_id", F.col(label_column).alias("label")).dropna().distinct()
    )
    return lookup_join(docs.select("doc_id", "text"), valid_labels, ["doc_id"]).select(
        "text", "label"
    )


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for a training sample. No single text may exceed 1/8 of ``text_bytes``."""

    rows: int = 4000
    text_bytes: int = 8 * 2**20


def collect_training_sample(examples: DataFrame, limits: SampleLimits) -> pa.Table:
    """Collect a roughly class-balanced sample of distinct, untruncated texts with their ``label``.

    Sampling is hash-based, so it does not depend on row order and duplicates count once.
    Rows without a text or label are skipped. ``population`` is the number of distinct
    texts that have the row's label.
    """
    eligible = examples.where(
        F.col("label").isNotNull()
        & F.octet_length("text").between(1, limits.text_bytes // 8)
    ).select("text", "label", F.xxhash64("text", "label").alias("draw"))
    text_sizes = stored(
        eligible.select(
            "draw", "label", F.octet_length("text").alias("size")
        ).distinct()
    )
    label_counts = text_sizes.groupBy("label").agg(F.count("*").alias("population"))
    # Hashes are uniformly distributed, so they approximate the rank within a label without a sort.
    approx_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("population")
    candidates = (
        lookup_join(text_sizes, label_counts, ["label"])
        .orderBy(approx_rank, "draw")
        .limit(limits.rows)
        .toArrow()
    )
    selected_indices = []
    remaining_bytes = limits.text_bytes
    for index, size in enumerate(candidates["size"].to_pylist()):
        if size <= remaining_bytes:
            selected_indices.append(index)
            remaining_bytes -= size
    sample_keys = candidates.select(["draw", "population"]).take(
        pa.array(selected_indices, pa.int64())
    )
    sample = eligible.join(
        F.broadcast(examples.sparkSession.createDataFrame(sample_keys)), "draw"
    )
    return sample.distinct().toArrow().sort_by("draw")
