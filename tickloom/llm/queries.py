"""Report queries that run the corpus operators on a data directory, given (spark, data_dir)."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import packing
from tickloom.llm.batches import shard_count
from tickloom.llm.datasets import join_labels
from tickloom.llm.hyperminhash import Similarity, find_near_duplicates
from tickloom.llm.language_id import fit_language_model, identify_languages
from tickloom.llm.lattice import find_similar_vectors
from tickloom.llm.mixing import mix_sources
from tickloom.llm.pii import PII_KINDS, find_personal_data
from tickloom.llm.quality import fit_quality_model, score_quality
from tickloom.llm.substring_dedup import remove_duplicate_substrings
from tickloom.llm.toxicity import fit_toxicity_model, score_toxicity

SOURCE_WEIGHTS = (5, 2, 1)
END_OF_DOCUMENT = 2
MIN_PASSAGE_WORDS = 51


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``labels`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer path for packing. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (4-word shingles) and whether it is kept."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), Similarity(shingle_words=4)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document word usage for a source mixture the same size as the corpus."""
    return mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS).usage()


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster and its number of near-duplicates with the same label."""
    return find_similar_vectors(read_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = fit_language_model(docs.where("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's coverage by duplicate 400-byte substrings and a hash of the remainder.

    Duplicate passages of over 50 words can be shorter than 400 bytes, so their word count is also
    reported.
    """
    docs = read_table(spark, data_dir, "documents")
    return remove_duplicate_substrings(
        docs, passage_words=MIN_PASSAGE_WORDS
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "aggregate(passages, 0L, (n, span) -> n + span.end - span.start) AS n_passage_words",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a hash of its format matches."""

    def serialize_spans(spans_col: str) -> Column:
        return F.expr(
            f"array_join(transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
        )

    counts = [
        F.expr(f"bigint(size(filter(base_spans, s -> s.kind = '{kind}'))) AS n_{kind}")
        for kind in PII_KINDS
    ]
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *counts,
        F.sha2(serialize_spans("base_spans"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's checksum and position in the packed 4,096-token sequences."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.tokenize_into_pieces(docs, get_tokenizer_path(), END_OF_DOCUMENT)
    checksummed = pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
    return packing.place_pieces(checksummed, shard_count(docs))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its quality filter result."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(
        join_labels(docs, read_table(spark, data_dir, "labels"), "quality")
    )
    return score_quality(docs, model).drop("text")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels from training."""
    held_out = _in_fold(0, of=5)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored = score_toxicity(
        docs, fit_toxicity_model(join_labels(docs, labels, "toxic"))
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
