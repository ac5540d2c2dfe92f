"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve the ``documents`` schema.
Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.hyperminhash import drop_near_duplicates
from tickloom.llm.language_id import fit_language_model, filter_by_language_score
from tickloom.llm.mixing import mix_sources
from tickloom.llm.packing import pack_documents
from tickloom.llm.pii import redact_personal_data
from tickloom.llm.queries import (
    END_OF_DOCUMENT,
    SOURCE_WEIGHTS,
    read_table,
    get_tokenizer_path,
)
from tickloom.session import stored


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop low-confidence documents.

    Null texts and texts without letters are dropped, as are all rows if none is labelled. ``lang``
    is set to the predicted language, even where it was null. Duplicate rows get the same result.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by id and by 80% similarity of 5-word shingles, keeping each group's lowest id.

    Documents without words and rows with a null id are never treated as near-duplicates.
    """
    return drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with type placeholders. All rows are kept, and text without PII is unchanged."""
    return _recompute_n_chars(redact_personal_data(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that the sorted sources have the repeating weights 5, 2, 1.

    Each document appears up to three times, untruncated and with its original id, in any order.
    The null source sorts last. Texts without words are dropped, and duplicate rows count once.
    """
    return mix_sources(docs, SOURCE_WEIGHTS).documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows and return each piece with its token ids, checksum and sequence position.

    Every copy of a document is packed. Null or blank text yields only the end-of-document token.
    """
    packed_df = pack_documents(docs, get_tokenizer_path(), END_OF_DOCUMENT)
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", remove_near_duplicates),
    ("pii", remove_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
