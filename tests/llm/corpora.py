"""Synthetic texts and edge-case rows that every corpus operator must handle."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "id root row document version size score spans base_spans kept lang_pred n_words start value "
    "whole label count salt features data"
).split()
SYLLABLES = {
    "aa": "ka ti mo ru sen pa lo ni".split(),
    "bb": "sch über ein ung zwö keit bau ich".split(),
    "cc": "же да ны ко ст ор ви ля".split(),
}


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate seeded random text in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with random strings."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = "".join(rng.choices("qwxyz", k=9))
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose name collisions."""
    df = frame(spark, rows, schema).repartition(3)
    return df.withColumns(
        {name: F.lit("?") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using a naive algorithm."""
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots
