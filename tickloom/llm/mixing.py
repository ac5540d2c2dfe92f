"""Weighted source mixing using a low-discrepancy schedule of fixed-size word blocks."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.spans import let
from tickloom.operators.blocks import split
from tickloom.operators.skew import lookup_join
from tickloom.session import stored

# Target rows per chunk and minimum chunk count for computing prefix sums.
_CHUNK_ROWS = 2**18
_MIN_CHUNKS = 256
# Bin size for matching points to source ranges, which turns a range join into an equi-join.
_CELL_POINTS = 1024
_WORD_END_PATTERN = r"(?<=\S)(?=\s)"


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix.

    ``sizes`` has a row per ``document`` (its id, source and text hash) with its ``size`` and number
    of ``copies``. ``targets`` has a row per ``source`` with ``source_size``, ``weight`` and
    ``target``. ``segments`` defines the mix: ordered by ``slot`` and ``offset``, each row selects
    ``length`` words of a ``document``, beginning at word ``start``, in a given ``epoch`` of its
    source.
    """

    sizes: DataFrame
    targets: DataFrame
    segments: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's sampled word count (``taken``) and its source's size and target."""
        word_counts = self.segments.groupBy("document").agg(
            F.sum("length").alias("taken")
        )
        with_targets = _join_on_source(
            self.sizes, self.targets.select("source", "source_size", "target")
        )
        return with_targets.join(word_counts, "document", "left").selectExpr(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            "nvl(taken, 0) AS taken",
            "source",
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return complete rows of ``docs``, unordered, once for each time they are sampled.

        The document that crosses a source's target is included if at least half of it is needed, so
        the source is off by at most half that document. Only ``blocks`` follows the schedule.
        """
        word_counts = self.segments.groupBy("document", "size").agg(
            F.sum("length").alias("words")
        )
        repeat_counts = word_counts.selectExpr(
            "document", "int((2 * words + size) DIV (2 * size)) AS times"
        )
        rows = self._rows(docs).join(repeat_counts, "document")
        return rows.select(F.inline(F.array_repeat("row", "times")))

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return the mix as one row per text block, with ``slot`` giving the training order.

        A block has its ``source``, ``n_words``, ``doc_ids`` and the corresponding ``texts``. Only a
        source's last block may be short. Each word keeps its leading whitespace, so concatenating a
        document's segments reproduces its text, except for trailing whitespace.
        """
        segments_by_doc = self.segments.groupBy("document").agg(
            F.collect_list(F.struct("slot", "offset", "start", "length")).alias("parts")
        )

        def extract_segments(words: Column) -> Column:
            def with_text(segment: Column) -> Column:
                segment_words = F.slice(
                    words, (segment.start + 1).cast("int"), segment.length.cast("int")
                )
                return segment.withField("text", F.array_join(segment_words, ""))

            return F.transform("parts", with_text)

        exploded = F.inline(
            let(F.split("row.text", _WORD_END_PATTERN), extract_segments)
        )
        segments = (
            self._rows(docs)
            .join(segments_by_doc, "document")
            .select("document.*", exploded)
        )
        sorted_segments = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "text"))
        )
        blocks = segments.groupBy("slot", "source").agg(
            F.sum("length").alias("n_words"), sorted_segments.alias("parts")
        )
        return blocks.selectExpr(
            "slot",
            "source",
            "n_words",
            "parts.doc_id AS doc_ids",
            "parts.text AS texts",
        )

    def _rows(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to one ``row`` per ``document``, shuffling only duplicated documents."""
        rows = docs.select(_document_key(), F.struct("*").alias("row"))
        duplicate_keys = self.sizes.where("copies > 1").select("document")
        if duplicate_keys.isEmpty():
            return rows
        deduped = lookup_join(
            rows, duplicate_keys, ["document"], "left_semi"
        ).dropDuplicates(["document"])
        return lookup_join(rows, duplicate_keys, ["document"], "left_anti").unionByName(
            deduped
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` of the corpus's words, allocated to its sources by weight.

    ``weights`` is a DataFrame with ``source`` and ``weight``, or a sequence cycled over the sources
    in code point order, nulls last. Each source is capped at ``max_epochs`` epochs; any shortfall
    is redistributed to the others by weight. Each source meets its target to the nearest word.

    A source's documents are reshuffled every epoch, concatenated and split into blocks. Slot i of
    the mix is assigned to the source whose cumulative weight range contains the i-th van der Corput
    point, and a source's k-th slot holds its k-th block. Any contiguous range of the mix therefore
    approximates the overall weights. The result depends on ``seed``, not on input row order.

    Null sources and ids are treated as ordinary values. Null or blank text has no words, and a
    source without a positive weight contributes none. Rows are deduplicated by id, source and text.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast(
        "long"
    )
    sizes = stored(
        docs.groupBy(_document_key(), word_count.alias("size")).agg(
            F.count("*").alias("copies")
        )
    )
    sources = sizes.groupBy("document.source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    targets = _compute_targets(
        _with_weights(stored(sources), weights), share, max_epochs
    )
    targets = stored(_allocate_blocks(targets, block_words))
    n_blocks, max_source_docs = targets.agg(F.sum("blocks"), F.max("documents")).first()
    block_segments = _build_blocks(
        sizes, targets, block_words, seed, _chunk_count(max_source_docs or 0)
    )
    segments = block_segments.join(
        _build_schedule(targets, n_blocks or 0), ["first_block", "block"]
    )
    columns = "slot", "offset", "document", "size", "epoch", "start", "length"
    return MixPlan(sizes, targets, segments.select(*columns))


def _document_key() -> Column:
    return F.struct("doc_id", "source", F.xxhash64("text").alias("version")).alias(
        "document"
    )


def _join_on_source(sizes: DataFrame, per_source: DataFrame) -> DataFrame:
    """Join on source, wrapping the join key in a struct to make it null-safe."""
    keyed = sizes.withColumn("key", F.struct("document.source"))
    return lookup_join(
        keyed, per_source.withColumn("key", F.struct("source")), ["key"]
    ).drop("key")


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(F.col("source").alias("name")).agg(
            F.max("weight").alias("weight")
        )
        sources = sources.join(source_weights, F.expr("source <=> name"), "left").drop(
            "name"
        )
    else:
        flagged = sources.withColumn("nameless", F.isnull("source"))
        ranked = (
            split(flagged, keys=(), order=("nameless", "source"))
            .numbered("place")
            .own_rows()
        )
        weight = F.lit([float(weight) for weight in weights])[
            (F.col("place") - 1) % len(weights)
        ]
        sources = ranked.select(*sources.columns, weight.alias("weight"))
    return sources.withColumn(
        "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    )


def _compute_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Compute each source's ``target`` word count by water-filling.

    Sources saturate in order of cap / weight. Each source yields a candidate level (words per unit
    of weight) assuming only the preceding sources are saturated; the true level is the maximum.
    """
    cap = F.when(F.col("weight") > 0, F.col("source_size") * max_epochs).otherwise(0)
    total_words = sources.agg(F.sum("source_size")).first()[0] or 0
    with_saturation = sources.withColumn("turn", F.try_divide(cap, "weight"))
    running_totals = split(with_saturation, keys=(), order=("turn", "source")).running(
        {"given": (F.sum, cap)}, backward={"open_weight": (F.sum, F.col("weight"))}
    )
    candidate_level = F.try_divide(
        share * total_words - (F.col("given") - cap), "open_weight"
    )
    level = running_totals.own_rows().agg(F.max(candidate_level)).first()[0] or 0.0
    return sources.withColumn("target", F.least(cap, level * F.col("weight")))


def _allocate_blocks(targets: DataFrame, block_words: int) -> DataFrame:
    """Add each source's rounded word ``quota`` and its range of global block indices."""
    quota = F.round("target").cast("long")
    with_quotas = targets.withColumns(
        {"quota": quota, "blocks": F.ceil(quota / block_words)}
    )
    range_ends = split(with_quotas, keys=(), order=("source",)).running(
        {"end": (F.sum, F.col("blocks"))}
    )
    return (
        range_ends.own_rows()
        .withColumn("first_block", F.col("end") - F.col("blocks"))
        .drop("end")
    )


def _build_schedule(targets: DataFrame, n_blocks: int) -> DataFrame:
    """Assign each ``slot`` a source, keyed by ``first_block``, and a rank within it as ``block``.

    The first 2^k van der Corput points are a permutation of the multiples of 2^-k in [0, 1). After
    scaling by 2^k, each source's range contains exactly one point per block. Slots whose point is
    outside every range are unused.
    """
    bits = max(1, (n_blocks - 1).bit_length())
    point = sum(
        F.shiftleft(F.shiftright("id", bit).bitwiseAND(1), bits - 1 - bit)
        for bit in range(bits)
    )
    points = targets.sparkSession.range(2**bits).select(
        F.col("id").alias("slot"),
        point.alias("point"),
        F.floor(point / _CELL_POINTS).alias("cell"),
    )
    cell_bounds = (
        f"first_block DIV {_CELL_POINTS}, (first_block + blocks - 1) DIV {_CELL_POINTS}"
    )
    source_ranges = targets.where("blocks > 0").selectExpr(
        "first_block", "blocks", f"explode(sequence({cell_bounds})) AS cell"
    )
    slots = lookup_join(points, source_ranges, ["cell"]).where(
        "point - first_block BETWEEN 0 AND blocks - 1"
    )
    chunk = F.floor(F.col("slot") / 2**bits * _chunk_count(n_blocks))
    slots = slots.select("first_block", "slot", chunk.alias("chunk"))
    ranked = _with_prefix_sum(slots, ["first_block"], ["slot"], F.lit(1))
    return ranked.select("first_block", "slot", F.col("before").alias("block"))


def _build_blocks(
    sizes: DataFrame, targets: DataFrame, block_words: int, seed: int, n_chunks: int
) -> DataFrame:
    """Return the document segments that make up each ``block`` of each source."""
    active_sources = targets.where("blocks > 0").select(
        "source", "source_size", "quota", "first_block"
    )
    doc_epochs = (
        _join_on_source(sizes.where("size > 0"), active_sources)
        .withColumn(
            "epoch", F.expr("explode(sequence(0, (quota - 1) DIV source_size))")
        )
        .withColumn("draw", F.xxhash64("document", "epoch", F.lit(seed)))
        .withColumn("chunk", F.floor(F.col("draw") / 2.0**64 * n_chunks))
    )
    doc_ranges = (
        _with_prefix_sum(
            doc_epochs, ["first_block", "epoch"], ["draw", "document"], F.col("size")
        )
        .withColumn("begin", F.col("epoch") * F.col("source_size") + F.col("before"))
        .withColumn("stop", F.least(F.col("begin") + F.col("size"), "quota"))
        .where("begin < stop")
    )
    spanned_blocks = F.expr(
        f"explode(sequence(begin DIV {block_words}, (stop - 1) DIV {block_words}))"
    )
    block_start = F.col("block") * block_words
    segment_start = F.greatest("begin", block_start)
    return doc_ranges.withColumn("block", spanned_blocks).withColumns(
        {
            "offset": segment_start - block_start,
            "start": segment_start - F.col("begin"),
            "length": F.least("stop", block_start + block_words) - segment_start,
        }
    )


def _chunk_count(n_rows: int) -> int:
    return max(_MIN_CHUNKS, n_rows // _CHUNK_ROWS)


def _with_prefix_sum(
    df: DataFrame, keys: list[str], order: list[str], value: Column
) -> DataFrame:
    """Add the exclusive prefix sum per key as ``before``, windowing one ``chunk`` at a time."""
    chunk_totals = df.groupBy(*keys, "chunk").agg(F.sum(value).alias("total"))
    offset = F.sum("total").over(Window.partitionBy(*keys).orderBy("chunk")) - F.col(
        "total"
    )
    chunk_offsets = chunk_totals.select(*keys, "chunk", offset.alias("carried"))
    chunk_window = Window.partitionBy(*keys, "chunk").orderBy(*order)
    prefix_sum = F.col("carried") + F.sum(value).over(chunk_window) - value
    return df.join(chunk_offsets, [*keys, "chunk"]).withColumn("before", prefix_sum)
