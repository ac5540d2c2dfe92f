"""PII detection using known formats and context patterns bootstrapped from the corpus.

Uses only built-in expressions, joins and aggregations; no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.spans import fields, let, find_match_spans, redact, with_context
from tickloom.operators.skew import fits_broadcast, lookup_join, salted_join
from tickloom.session import stored

PII_KINDS = ("email", "ip", "card", "phone")

# Known formats. Lookbehinds and possessive quantifiers keep matching linear and avoid stack
# overflows on long inputs.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
_IP_IN_RANGE_PATTERN = r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})?(?:\.|$)){4}$"
_CARD_PATTERN = r"[0-9](?:[ -]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"
# Candidate identifiers: groups of digits, or a token containing a digit, "_" or "@".
_IDENTIFIER_PATTERN = (
    r"(?<![\w.@+-])(?:\(?[0-9]++(?:[ ().-]{1,2}+[0-9]++(?![\w@]))++"
    r"|[A-Za-z.+-]*+[0-9_@](?:[.+-]*+[\w@])*+)"
)
_MIN_IDENTIFIER_LENGTH = 6
_CONTEXT_CHARS = 64


@dataclass(frozen=True)
class Bootstrap:
    """Settings for pattern bootstrapping.

    In each of ``passes`` iterations, a pattern is accepted if it occurs with at least
    ``min_support`` distinct trusted identifiers and its confidence is at least ``min_confidence``.
    If ``spellings`` is enabled, the common shape of each PII kind also counts as a pattern. This
    catches mistyped card numbers and phone numbers without a country code, at the cost of false
    positives on harmless numbers with the same shape.
    """

    passes: int = 3
    min_support: int = 3
    min_confidence: float = 0.5
    spellings: bool = True


def find_personal_data(
    docs: DataFrame, bootstrap: Bootstrap = Bootstrap()
) -> DataFrame:
    """Add ``base_spans`` (format matches) and ``spans`` (format and bootstrapped matches).

    Both are arrays of ``kind``, ``start`` and ``end``, sorted by kind in ``PII_KINDS`` order, then
    by start. The formats are email addresses, IPv4 addresses, card numbers of 16 to 19 digits that
    pass the Luhn check, and phone numbers with a leading plus and 8 to 15 digits. Each format uses
    leftmost non-overlapping matching, and matches that fail validation are dropped. Valid matches
    seed ``propagate_trust``, and every mention of a discovered identifier is added unless it
    overlaps a base span.

    Null or empty text yields no spans. Duplicate rows get the same spans, and a null ID is treated
    like any other ID.
    """
    mentions = stored(_extract_mentions(docs))
    trusted = propagate_trust(mentions, docs, bootstrap)
    candidates = mentions.where("kind IS NULL").drop("kind")
    discovered = (
        salted_join(candidates, trusted, ["identifier"], ["document"])
        .groupBy("document")
        .agg(F.collect_list(F.struct("kind", "start", "end")).alias("discovered"))
    )
    keyed_docs = docs.drop("base_spans", "spans").select(
        _document_key(), F.struct("*").alias("row")
    )
    base_spans = F.transform(
        _find_format_spans(F.col("row.text")),
        lambda span: fields(span, "kind", "start", "end"),
    )
    joined = lookup_join(keyed_docs, discovered, ["document"], "left").withColumn(
        "base_spans", base_spans
    )
    spans = _sort_spans(F.concat("base_spans", F.coalesce("discovered", F.array())))
    return joined.select("row.*", "base_spans", spans.alias("spans"))


def redact_personal_data(
    docs: DataFrame, bootstrap: Bootstrap = Bootstrap()
) -> DataFrame:
    """Return all rows with PII in ``text`` replaced by a placeholder such as ``[EMAIL]``."""
    annotated = find_personal_data(
        docs.select("doc_id", "text", F.struct("*").alias("whole")), bootstrap
    )
    redacted = F.col("whole").withField("text", redact(F.col("text"), F.col("spans")))
    return annotated.select(redacted.alias("whole")).select("whole.*")


def propagate_trust(
    mentions: DataFrame, docs: DataFrame, bootstrap: Bootstrap
) -> DataFrame:
    """Propagate ``trust`` and ``kind`` from the seeds through the pattern-identifier graph.

    A pattern is the unigram or bigram before a mention, or the bigram after it. Its confidence is
    the mean trust of its distinct identifiers times its specificity: the fraction of its
    occurrences in ``docs`` that are adjacent to any identifier. Specificity filters out generally
    common words. An identifier's trust is the confidence of its best accepted pattern, so
    identifiers found in one pass support more patterns in the next, with trust decaying each hop.
    """
    trusted = seeds = stored(_find_seed_identifiers(mentions, bootstrap))
    edges = stored(
        mentions.select("identifier", "copies", F.explode("patterns").alias("pattern"))
        .groupBy("pattern", "identifier")
        .agg(F.sum("copies").alias("uses"))
    )
    patterns = edges.groupBy("pattern").agg(
        F.count("*").alias("fillers"), F.sum("uses").alias("uses")
    )
    patterns = stored(patterns.where(F.col("fillers") >= bootstrap.min_support))
    specific_patterns = patterns.join(
        _count_pattern_occurrences(docs, patterns.select("pattern")), "pattern"
    ).selectExpr("pattern", "fillers", "least(uses / occurrences, 1) AS specificity")
    specific_patterns = specific_patterns.where(
        F.col("specificity") >= bootstrap.min_confidence
    )
    graph = stored(
        salted_join(edges.drop("uses"), specific_patterns, ["pattern"], ["identifier"])
    )
    for _ in range(0 if graph.isEmpty() else bootstrap.passes):
        confidence = F.col("specificity") * F.sum("trust") / (F.col("fillers") + 1)
        accepted_patterns = (
            graph.join(trusted, "identifier")
            .groupBy("pattern", "fillers", "specificity")
            .agg(
                F.round(confidence, 9).alias("trust"),
                F.mode("kind", deterministic=True).alias("kind"),
                F.count("*").alias("support"),
            )
            .where(F.col("support") >= bootstrap.min_support)
            .where(F.col("trust") >= bootstrap.min_confidence)
        )
        candidates = salted_join(graph, accepted_patterns, ["pattern"], ["identifier"])
        trusted = stored(
            _select_best_per_key(
                candidates.select(*seeds.columns).unionByName(seeds), "identifier"
            )
        )
    return trusted


def _find_seed_identifiers(mentions: DataFrame, bootstrap: Bootstrap) -> DataFrame:
    """Return format matches with full trust and, optionally, identifiers with their common shape.

    A shape's confidence is the fraction of a kind's distinct identifiers that have that shape.
    """
    identifiers = mentions.groupBy("identifier", "spelling").agg(
        F.min("kind").alias("kind")
    )
    classified = identifiers.where("kind IS NOT NULL")
    seeds = classified.select("identifier", "kind", F.lit(1.0).alias("trust"))
    if not bootstrap.spellings:
        return seeds
    common_shapes = (
        classified.groupBy("kind", "spelling")
        .agg(F.count("*").alias("support"))
        .join(F.broadcast(classified.groupBy("kind").count()), "kind")
        .withColumn("trust", F.col("support") / (F.col("count") + 1))
        .where(F.col("support") >= bootstrap.min_support)
        .where(F.col("trust") >= bootstrap.min_confidence)
    )
    unclassified = identifiers.where("kind IS NULL").drop("kind")
    shape_matches = lookup_join(
        unclassified, _select_best_per_key(common_shapes, "spelling"), ["spelling"]
    )
    return seeds.unionByName(shape_matches.drop("spelling"))


def _select_best_per_key(candidates: DataFrame, key: str) -> DataFrame:
    best = candidates.groupBy(key).agg(F.max(F.struct("trust", "kind")).alias("best"))
    return best.select(key, "best.*")


def _shape_hash(value: Column) -> Column:
    """Hash a value's shape: strip the country code, then normalize digits and runs of letters."""
    without_country_code = F.regexp_replace(value, r"^\+[0-9]{1,3}[ .-]", "")
    return F.xxhash64(
        F.regexp_replace(
            F.regexp_replace(without_country_code, "[0-9]", "9"), "[A-Za-z]+", "a"
        )
    )


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("version")).alias("document")


def _find_format_spans(text: Column) -> Column:
    """Return spans matching the four formats, skipping texts without the required "@" or digit."""

    def extract_digits(value: Column) -> Column:
        return F.regexp_replace(value, "[^0-9]", "")

    def match_format(kind: str, pattern: str, prefilter: Column, is_valid) -> Column:
        valid_spans = F.filter(
            find_match_spans(F.when(prefilter, text), pattern),
            lambda span: is_valid(span.value),
        )
        return F.transform(
            valid_spans, lambda span: span.withField("kind", F.lit(kind))
        )

    return let(
        text.rlike("[0-9]"),
        lambda has_digit: F.concat(
            match_format(
                "email", _EMAIL_PATTERN, text.contains("@"), lambda value: F.lit(True)
            ),
            match_format(
                "ip",
                _IP_PATTERN,
                has_digit,
                lambda value: value.rlike(_IP_IN_RANGE_PATTERN),
            ),
            match_format(
                "card",
                _CARD_PATTERN,
                has_digit,
                lambda value: let(extract_digits(value), _is_card_number),
            ),
            match_format(
                "phone",
                _PHONE_PATTERN,
                has_digit,
                lambda value: F.length(extract_digits(value)).between(8, 15),
            ),
        ),
    )


def _is_card_number(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda total, term: total + term)
    return F.length(digits).between(16, 19) & (checksum % 10 == 0)


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract seed mentions (non-null ``kind``) and candidate mentions, with context patterns."""
    text = F.col("text")
    candidate_spans = F.transform(
        F.filter(
            find_match_spans(F.when(text.rlike("[0-9_@]"), text), _IDENTIFIER_PATTERN),
            lambda span: span.end - span.start >= _MIN_IDENTIFIER_LENGTH,
        ),
        lambda span: span.withField("kind", F.lit(None).cast("string")),
    )
    spans = with_context(
        text, F.concat(_find_format_spans(text), candidate_spans), _CONTEXT_CHARS
    )

    def extract_word(context_col: str, pattern: str, group: int) -> Column:
        return F.nullif(
            F.regexp_extract(F.lower(context_col), pattern, group), F.lit("")
        )

    before = [
        extract_word("before", r"(?:(\p{L}++)\P{L}++)?(\p{L}++)[^\p{L}\p{N}]{0,4}\z", n)
        for n in (1, 2)
    ]
    after = [
        extract_word("after", r"^[^\p{L}\p{N}]{0,4}(\p{L}++)\P{L}++(\p{L}++)", n)
        for n in (1, 2)
    ]
    patterns = F.array(
        _context_hash(0, before[1]), _context_hash(0, *before), _context_hash(1, *after)
    )
    mentions = (
        docs.select(_document_key(), F.inline(spans))
        .withColumn("identifier", F.xxhash64(F.lower("value")))
        .withColumns(
            {
                "spelling": _shape_hash(F.col("value")),
                "patterns": F.array_compact(patterns),
            }
        )
        .groupBy(
            "document", "start", "end", "kind", "identifier", "spelling", "patterns"
        )
        .agg(F.count("*").alias("copies"))
    )
    doc_window = Window.partitionBy("document")
    is_seed = F.col("kind").isNotNull()
    seed_end = F.max(F.when(is_seed, F.col("end"))).over(doc_window.orderBy("start"))
    seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps_seed = F.coalesce(
        (seed_end > F.col("start")) | (seed_start < F.col("end")), F.lit(False)
    )
    return (
        mentions.withColumn("touches", overlaps_seed)
        .where(is_seed | ~F.col("touches"))
        .drop("touches")
    )


def _context_hash(side: int, *words: Column) -> Column:
    """Hash the context words on one side of a mention, or return null if the first is null."""
    return F.when(words[0].isNotNull(), F.xxhash64(F.lit(side), *words))


def _count_pattern_occurrences(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count occurrences of ``patterns``, or of all patterns if it is too large to broadcast."""
    words = docs.select(
        F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0).alias("words")
    )
    exploded = words.select("words", F.posexplode_outer("words").alias("place", "word"))
    bigram = F.get("words", F.col("place") - 1), F.col("word")
    context_hashes = (
        _context_hash(0, bigram[1]),
        _context_hash(0, *bigram),
        _context_hash(1, *bigram),
    )
    occurrences = exploded.select(F.explode(F.array(*context_hashes)).alias("pattern"))
    if fits_broadcast(patterns, 32 * patterns.count()):
        occurrences = occurrences.join(F.broadcast(patterns), "pattern", "left_semi")
    return occurrences.groupBy("pattern").agg(F.count("*").alias("occurrences"))


def _sort_spans(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        kind_rank = F.array_position(F.lit(list(PII_KINDS)), span.kind)
        return F.struct(kind_rank.alias("place"), span.alias("span"))

    return F.sort_array(F.transform(spans, with_sort_key))["span"]
