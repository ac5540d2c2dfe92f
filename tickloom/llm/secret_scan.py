"""Secret scanning with a high-recall regex and a random forest that filters out false positives.

The forest is trained by Spark ML and applied as a SQL expression; no Python runs on the executors.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.spans import find_match_spans, redact, with_context
from tickloom.operators.skew import lookup_join, salted_join
from tickloom.session import stored

# A candidate is the value of an assignment, or a long run of characters typical of keys.
_CANDIDATE_PATTERN = (
    r"""(?<=[=:"' ])(?<=[=:] ?["']?)(?!//)[^\s"'=:,;]{8,}+={0,2}"""
    r"|(?<![\w+/-])[\w+/-]{16,}+(?:={1,2}+(?![\w\"']))?"
)
# Context and path keywords that suggest a candidate is a credential or a false positive.
_SECRET_WORDS = (
    "pass(?:word|wd)?|pwd|secret|token|key|auth|authorization|bearer|credentials?"
)
_BENIGN_WORDS = (
    "commit|sha|md|hash|checksum|digest|uuid|id|etag|version|example|sample|dummy"
)
_SECRET_PATHS = "env|config|settings|secrets?|credentials?|deploy|prod"
_BENIGN_PATHS = "tests?|examples?|samples?|docs?|fixtures?|mocks?|lock|readme"
_CONTEXT_CHARS = 40
# Matches the subwords of a camelCase or snake_case identifier.
_SUBWORD_PATTERN = r"\p{Lu}?\p{Ll}{2,}+|\p{Lu}{3,}(?!\p{Ll})"


@dataclass(frozen=True)
class SecretForest:
    """Decision trees as SQL expressions over the features, each voting 1 (secret) or 0 (benign)."""

    trees: tuple[str, ...]

    def score(self) -> Column:
        """Return the fraction of trees that vote for a secret."""
        votes = F.array(*map(F.expr, self.trees))
        return F.aggregate(votes, F.lit(0), lambda total, vote: total + vote) / len(
            self.trees
        )


def build_corpus_dictionary(docs: DataFrame, min_count: int = 5) -> DataFrame:
    """Return each ``word`` of three or more letters that occurs at least ``min_count`` times."""
    tokens = docs.select(
        F.explode(F.regexp_extract_all("text", F.lit(r"\S+"), 0)).alias("token")
    )
    word = F.lower(F.regexp_extract("token", r"^\p{P}*+(\p{L}{3,}+)\p{P}*+$", 1)).alias(
        "word"
    )
    counts = (
        tokens.groupBy("token").count().groupBy(word).agg(F.sum("count").alias("uses"))
    )
    return stored(counts.where(F.col("uses") >= min_count).select("word")).where(
        "word != ''"
    )


def fit_secret_forest(
    findings: DataFrame,
    dictionary: DataFrame,
    max_findings: int = 20_000,
    num_trees: int = 25,
    max_depth: int = 8,
    seed: int = 0,
) -> SecretForest:
    """Train a random forest on at most ``max_findings`` labelled findings, sampled by hash.

    ``findings`` needs the columns ``value``, ``before``, ``after``, ``path`` and ``is_secret``, as
    returned by ``scan_secrets``. Rows with a missing value or label are skipped, and duplicates
    count once. With no training data, the forest classifies every candidate as a secret.
    """
    labelled = findings.select(
        "value", "before", "after", "path", F.col("is_secret").cast("double")
    )
    labelled = (
        labelled.dropna(subset=["value", "is_secret"])
        .distinct()
        .withColumn("draw", F.xxhash64("*"))
    )
    sample = stored(labelled.orderBy("draw").limit(max_findings))
    if sample.isEmpty():
        return SecretForest(("1",))
    feature_vector = array_to_vector("features").alias("features")
    # Bootstrap sampling depends on row order, so sort the bounded sample for reproducibility.
    sorted_sample = (
        _with_features(sample, dictionary).repartition(1).sortWithinPartitions("draw")
    )
    classifier = RandomForestClassifier(
        labelCol="is_secret", numTrees=num_trees, maxDepth=max_depth, seed=seed
    )
    forest = classifier.fit(
        stored(sorted_sample).coalesce(1).select(feature_vector, "is_secret")
    )
    nodes = re.finditer(
        r"If \(feature (\d+) <= (\S+)\)|Predict: (\d)", forest.toDebugString
    )
    return SecretForest(tuple(_tree_to_sql(nodes) for _ in range(num_trees)))


def scan_secrets(
    docs: DataFrame, forest: SecretForest, dictionary: DataFrame
) -> DataFrame:
    """Find and classify every candidate secret in rows of ``doc_id``, ``path`` and ``text``.

    Each finding has ``doc_id``, ``path``, ``version`` (a hash of the document text), ``start`` and
    ``end`` offsets in code points, ``value``, the ``before`` and ``after`` context, the forest's
    ``score``, and ``is_secret`` (true if the score is at least 0.5). Null or empty text yields no
    findings, and a null path matches no path keywords. Duplicate rows produce duplicate findings,
    and a null ID is treated like any other ID.
    """
    text = F.col("text")
    spans = with_context(
        text, find_match_spans(text, _CANDIDATE_PATTERN), _CONTEXT_CHARS
    )
    candidates = stored(
        docs.select(
            "doc_id", "path", F.xxhash64(text).alias("version"), F.inline(spans)
        )
    )
    scored = _with_features(candidates, dictionary).select(
        *candidates.columns, forest.score().alias("score")
    )
    return scored.withColumn("is_secret", F.col("score") >= 0.5)


def redact_secrets(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return all rows, replacing findings classified as secrets with ``[SECRET]``."""
    span = F.struct("start", "end", F.lit("secret").alias("kind"))
    secrets_by_doc = findings.where("is_secret").groupBy(
        F.struct("doc_id", "version").alias("document")
    )
    document_key = F.struct("doc_id", F.xxhash64("text").alias("version")).alias(
        "document"
    )
    keyed_docs = docs.select(document_key, F.struct("*").alias("row"))
    joined = lookup_join(
        keyed_docs,
        secrets_by_doc.agg(F.collect_set(span).alias("spans")),
        ["document"],
        "left",
    )
    redacted = F.col("row").withField("text", redact(F.col("row.text"), F.col("spans")))
    return joined.select(redacted.alias("row")).select("row.*")


def _with_features(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add a ``features`` array to each finding.

    Features cover length, character classes and transitions, dictionary coverage, path and context.
    """
    subword = F.explode(
        F.regexp_extract_all("value", F.lit(_SUBWORD_PATTERN), 0)
    ).alias("part")
    value_subwords = findings.select("value").distinct().select("value", subword)
    words = stored(value_subwords.withColumn("word", F.lower("part")))
    matched_words = salted_join(words, dictionary, ["word"], ["value"], "left_semi")
    coverage = matched_words.groupBy("value").agg(
        F.sum(F.length("part")).alias("covered")
    )

    def match_ratio(pattern: str) -> Column:
        return F.try_divide(F.regexp_count("value", F.lit(pattern)), F.length("value"))

    def has_keyword(column: str, keywords: str, suffix_pattern: str = "") -> Column:
        normalized = F.lower(F.regexp_replace(column, "(?<=[a-z])(?=[A-Z])", " "))
        return normalized.rlike(f"(?<![a-z])(?:{keywords})(?![a-z]){suffix_pattern}")

    features = [
        F.length("value"),
        match_ratio("[0-9]"),
        match_ratio("[A-Z]"),
        match_ratio(r"[^\p{L}0-9]"),
        match_ratio("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        match_ratio(r"(.)(?=\1)"),
        F.try_divide("covered", F.length("value")),
        has_keyword("path", _SECRET_PATHS),
        has_keyword("path", _BENIGN_PATHS),
        has_keyword("before", _SECRET_WORDS, "[^a-z]*$"),
        has_keyword("before", _SECRET_WORDS),
        has_keyword("before", _BENIGN_WORDS, "[^a-z]*$"),
        has_keyword("after", _BENIGN_WORDS),
        F.col("before").rlike("""[=:] ?["']?$"""),
    ]
    feature_array = F.array(
        *(F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
    )
    with_coverage = salted_join(findings, coverage, ["value"], findings.columns, "left")
    return with_coverage.withColumn("features", feature_array).drop("covered")


def _tree_to_sql(nodes: Iterator[re.Match]) -> str:
    """Consume one tree from a preorder node iterator and return it as a SQL expression."""
    feature, threshold, prediction = next(nodes).groups()
    if prediction:
        return prediction
    return f"if(features[{feature}] <= {threshold}D, {_tree_to_sql(nodes)}, {_tree_to_sql(nodes)})"
