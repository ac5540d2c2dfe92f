"""Apply one corpus operator to a Parquet table, and write the result to a new folder."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.datasets import join_labels
from tickloom.llm.hyperminhash import Similarity, drop_near_duplicates
from tickloom.llm.language_id import (
    fit_language_model,
    identify_languages,
    detect_language_spans,
)
from tickloom.llm.lattice import find_similar_vectors
from tickloom.llm.mixing import mix_sources
from tickloom.llm.packing import WINDOW, assemble_sequences, pack_documents
from tickloom.llm.pii import Bootstrap, redact_personal_data
from tickloom.llm.quality import fit_quality_model, score_quality
from tickloom.llm.secret_scan import (
    build_corpus_dictionary,
    fit_secret_forest,
    redact_secrets,
    scan_secrets,
)
from tickloom.llm.substring_dedup import drop_repeated_passages
from tickloom.llm.toxicity import fit_toxicity_model, score_toxicity
from tickloom.session import session_builder


def languages(docs: DataFrame, spans: bool) -> DataFrame:
    """Identify each document's language with a model trained on those that have a lang label."""
    model = fit_language_model(docs)
    return identify_languages(
        detect_language_spans(docs, model) if spans else docs, model
    )


def quality(docs: DataFrame, labels: str) -> DataFrame:
    """Add word and repetition counts, a quality score and a verdict to each document."""
    examples = join_labels(docs, docs.sparkSession.read.parquet(labels), "quality")
    return score_quality(docs, fit_quality_model(examples))


def toxicity(docs: DataFrame, labels: str) -> DataFrame:
    """Add a toxicity score to each document."""
    examples = join_labels(docs, docs.sparkSession.read.parquet(labels), "toxic")
    return score_toxicity(docs, fit_toxicity_model(examples))


def near_copies(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(docs, Similarity(shingle_words))


def near_vectors(embeddings: DataFrame) -> DataFrame:
    """Assign a shared cluster label to near-duplicate embeddings."""
    return find_similar_vectors(embeddings)


def passages(docs: DataFrame, length: int) -> DataFrame:
    """Remove repeated passages from the texts."""
    return drop_repeated_passages(docs, length)


def personal_data(docs: DataFrame, spellings: bool) -> DataFrame:
    """Redact PII in the texts, replacing each match with its entity type."""
    return redact_personal_data(docs, Bootstrap(spellings=spellings))


def secrets(docs: DataFrame, findings: str) -> DataFrame:
    """Redact credentials in the texts. An optional path column improves detection."""
    dictionary = build_corpus_dictionary(docs)
    forest = fit_secret_forest(docs.sparkSession.read.parquet(findings), dictionary)
    docs_with_path = (
        docs if "path" in docs.columns else docs.withColumn("path", F.lit(""))
    )
    return redact_secrets(docs, scan_secrets(docs_with_path, forest, dictionary))


def mix(docs: DataFrame, weights: str, share: float, blocks: bool) -> DataFrame:
    """Downsample and upsample documents to match the given source weights."""
    plan = mix_sources(docs, docs.sparkSession.read.parquet(weights), share)
    return plan.blocks(docs) if blocks else plan.documents(docs)


def pack(
    docs: DataFrame, tokenizer: str, end_id: int, pad_id: int, window: int
) -> DataFrame:
    """Tokenize the texts and pack them into padded sequences."""
    return assemble_sequences(
        pack_documents(docs, tokenizer, end_id, window), pad_id, window
    )


def _required_arg(help_text: str, arg_type: type = str) -> dict:
    return {"required": True, "type": arg_type, "help": help_text}


def _optional_arg(help_text: str, default: float) -> dict:
    is_flag = isinstance(default, bool)
    parse_kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if is_flag
        else {"type": type(default)}
    )
    return {
        "default": default,
        "help": f"{help_text} (default: {default})",
        **parse_kwargs,
    }


_OPTIONS = {
    languages: {
        "--spans": _optional_arg("also tell where a text changes language", False)
    },
    quality: {"--labels": _required_arg("table of doc_id and quality, 1 for good")},
    toxicity: {"--labels": _required_arg("table of doc_id and toxic, 1 for toxic")},
    near_copies: {
        "--shingle-words": _optional_arg("words in a shingle", Similarity.shingle_words)
    },
    near_vectors: {},
    passages: {"--length": _optional_arg("bytes in the shortest passage", 400)},
    personal_data: {
        "--spellings": _optional_arg("also take what is written like known data", True)
    },
    secrets: {
        "--findings": _required_arg("table of value, before, after, path and is_secret")
    },
    mix: {
        "--weights": _required_arg("table of source and weight"),
        "--share": _optional_arg(
            "size of the mix, as a share of the corpus's words", 1.0
        ),
        "--blocks": _optional_arg(
            "write equal blocks with their slot in the schedule", False
        ),
    },
    pack: {
        "--tokenizer": _required_arg("JSON file of the tokenizer"),
        "--end-id": _required_arg("id that ends a document", int),
        "--pad-id": _optional_arg("id that fills up a sequence", 0),
        "--window": _optional_arg("ids in a sequence", WINDOW),
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command. Fails if the output path already exists."""
    parser = argparse.ArgumentParser("python -m tickloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for operator, options in _OPTIONS.items():
        name, help_text = operator.__name__.replace("_", "-"), operator.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(operator=operator)
        subparser.add_argument(
            "--input", **_required_arg("Parquet file or folder to read")
        )
        subparser.add_argument(
            "--output", **_required_arg("folder to write, which must not exist")
        )
        for flag, settings in options.items():
            subparser.add_argument(flag, **settings)
    args = vars(parser.parse_args(argv))
    operator, input_path, output_path = (
        args.pop(name) for name in ("operator", "input", "output")
    )
    spark = session_builder("tickloom-corpus").getOrCreate()
    operator(spark.read.parquet(input_path), **args).write.parquet(output_path)
