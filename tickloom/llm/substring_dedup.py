"""Exact substring deduplication for a corpus, using sharded suffix arrays.

A window is the ``length`` bytes starting at a given position. Its anchor is a content-defined
substring, so identical windows have identical anchors. Consecutive windows with the same anchor
form a segment. Sharding segments by anchor therefore puts all identical windows in one suffix
array, and a segment whose anchor occurs only once in the corpus does not need to be shuffled.

The same algorithm finds duplicate word sequences by using words as symbols instead of bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    TokenizedTexts,
    mark_run_starts,
    flatten_bytes,
    concat_ranges,
    slice_texts,
)
from tickloom.llm.graph import map_groups
from tickloom.llm.scratch import materialize_sequentially
from tickloom.llm.spans import let
from tickloom.llm.suffix_array import (
    eight_byte_view,
    compute_permuted_lcp,
    build_suffix_array,
)
from tickloom.operators.skew import lookup_join, salted_join
from tickloom.session import stored

# Texts have a two-column key. A segment searched as a text uses its anchor and digest as that key.
_TEXT = ["id", "version"]
_SEGMENT = ["anchor", "digest"]
_POSITION_COLUMNS = [*_TEXT, "start"]
# The anchor never changes in periodic text, so segments are also capped at about this many windows.
_SEGMENT_WINDOWS = 2048
_SCAN_BYTES = 2**15


class _ByteUnit:
    """Reads binary texts, with positions and sizes measured in bytes."""

    symbol_bytes = 1

    def hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return symbol codes that are consistent across the corpus, and the text offsets."""
        return flatten_bytes(texts)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``hashes``, but with compact ids that need only be consistent within this batch."""
        return flatten_bytes(texts)

    def symbols(self, text: Column) -> Column:
        """Convert a text to the symbol sequence that ``part`` slices."""
        return text

    def part(self, symbols: Column, start: Column, size: Column) -> Column:
        """Return a slice of the symbols as a text."""
        return _slice_bytes(symbols, start, start + size)


class _WordUnit:
    """Word-level counterpart of ``_ByteUnit`` for strings. Ignores whitespace differences."""

    symbol_bytes = 8

    def hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts(texts)
        return words.hashes(), words.offsets

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts(texts)
        return words.ids, words.offsets

    def symbols(self, text: Column) -> Column:
        return F.array_remove(F.split(text, r"\s"), "")

    def part(self, symbols: Column, start: Column, size: Column) -> Column:
        return F.array_join(
            F.slice(symbols, (start + 1).cast("int"), size.cast("int")), " "
        )


_Unit = _ByteUnit | _WordUnit


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 400,
    shard_bytes: int = 2**21,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a duplicate substring of ``length`` UTF-8 bytes.

    All occurrences are removed, including the first, both within and across documents. A match
    never crosses a document boundary. Returns each row's ``doc_id``, ``n_bytes``, the maximal byte
    spans ``removed``, and the remaining content as ``kept``. That column is binary because a span
    boundary may split a character. ``shard_bytes`` limits how much data one anchor contributes to a
    suffix array and does not affect the result.

    A duplicate sequence of short words may be under ``length`` bytes. If ``passage_words`` is set,
    a ``passages`` column lists the maximal word spans covered by duplicate sequences of that many
    words, ignoring differences in ASCII whitespace. This does not affect what is removed.

    Null text is treated as empty. Identical rows count as duplicates of each other, and a null id
    is treated like any other id.
    """
    marked = _mark_duplicate_spans(
        docs.select("doc_id", "text"), length, shard_bytes, passage_words
    )
    retained_bytes = F.array_join(
        _slice_between_spans(F.col("data"), F.col("removed")), ""
    ).cast("binary")
    return marked.select(
        "row.doc_id",
        F.octet_length("data").cast("long").alias("n_bytes"),
        F.coalesce("removed", F.array()).alias("removed"),
        F.coalesce(retained_bytes, "data").alias("kept"),
        *(
            [F.coalesce("passages", F.array()).alias("passages")]
            if passage_words
            else []
        ),
    )


def drop_repeated_passages(
    docs: DataFrame, length: int = 400, shard_bytes: int = 2**21
) -> DataFrame:
    """Deduplicate ``text`` as in ``remove_duplicate_substrings``, keeping all rows and columns.

    A character split by a span boundary is dropped entirely, as are replacement characters at
    either end of a retained fragment. Null texts and texts without duplicates are unchanged. A
    fully duplicated text becomes empty.
    """
    fragments = F.transform(
        _slice_between_spans(F.col("data"), F.col("removed")),
        lambda fragment: F.btrim(
            F.make_valid_utf8(fragment), F.lit("\N{REPLACEMENT CHARACTER}")
        ),
    )
    text = F.coalesce(F.array_join(fragments, ""), F.col("data").cast("string"))
    cleaned = F.col("row").withField("text", F.when(F.col("row.text"), text))
    return (
        _mark_duplicate_spans(docs, length, shard_bytes)
        .select(cleaned.alias("row"))
        .select("row.*")
    )


def _mark_duplicate_spans(
    docs: DataFrame, length: int, shard_bytes: int, passage_words: int | None = None
) -> DataFrame:
    """Return each ``row``, its text bytes as ``data``, and any duplicate spans as ``removed``.

    To avoid storing the text twice, ``row.text`` is replaced with a not-null flag. If
    ``passage_words`` is set, duplicate word spans are added as ``passages``.
    """
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.select(
        F.struct("*").withField("text", F.isnotnull("text")).alias("row"),
        F.xxhash64("doc_id").alias("id"),
        F.xxhash64(data).alias("version"),
        data.alias("data"),
    )
    duplicate_spans = _materialize_duplicate_spans(
        texts.drop("row"), _ByteUnit(), length, shard_bytes
    )
    marked = lookup_join(texts, duplicate_spans, _TEXT, "left")
    if not passage_words:
        return marked
    utf8_texts = texts.select(
        *_TEXT, F.make_valid_utf8(F.col("data").cast("string")).alias("data")
    )
    passages = _materialize_duplicate_spans(
        utf8_texts, _WordUnit(), passage_words, shard_bytes
    )
    return lookup_join(
        marked, passages.withColumnRenamed("removed", "passages"), _TEXT, "left"
    )


def _materialize_duplicate_spans(
    texts: DataFrame, unit: _Unit, length: int, shard_bytes: int
) -> DataFrame:
    """Materialize each text's merged duplicate spans and release the intermediate shuffle files."""
    anchor_lengths = sorted({max(1, length // 3), length - length // 16, length})
    return materialize_sequentially(
        _merge_spans(
            _find_duplicate_spans(texts, unit, length, anchor_lengths, shard_bytes)
        )
    )


def _find_duplicate_spans(
    texts: DataFrame,
    unit: _Unit,
    length: int,
    anchor_lengths: list[int],
    shard_bytes: int,
) -> DataFrame:
    """Return text spans whose union covers exactly the duplicate windows.

    Identical segments are deduplicated and counted before building the suffix array. If an anchor
    is still skewed, its segments are searched recursively as texts, with a longer anchor to
    separate them. The longest anchor is the full window.
    """
    segments = stored(_build_segments(texts, unit, length, anchor_lengths[0]))
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(F.sum("anchors").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    segments = lookup_join(
        segments, repeated_anchors, ["anchor"], "left_semi", salt_by=_POSITION_COLUMNS
    )
    distinct_segments = segments.groupBy(*_SEGMENT, "size").agg(
        F.count("*").alias("copies"), F.min(F.struct(*_POSITION_COLUMNS)).alias("place")
    )
    distinct_segments = stored(
        distinct_segments.select(*_SEGMENT, "size", "copies", "place.*")
    )
    anchor_loads = distinct_segments.groupBy("anchor").agg(
        (F.sum("size") * unit.symbol_bytes).alias("load")
    )
    skewed_anchors = stored(
        anchor_loads.where(
            (F.col("load") > shard_bytes) & F.lit(len(anchor_lengths) > 1)
        )
    )

    schema = "anchor long, digest long, first long, stop long"
    regular_segments = lookup_join(
        distinct_segments, skewed_anchors, ["anchor"], "left_anti", ["digest"]
    )
    regular_segments = _with_segment_bytes(regular_segments, texts, unit)
    spans = map_groups(
        regular_segments,
        "anchor",
        lambda shard: _search_shard(shard, unit, length),
        schema,
    )
    if not skewed_anchors.isEmpty():
        skewed_segments = lookup_join(
            distinct_segments, skewed_anchors, ["anchor"], "left_semi", ["digest"]
        )
        skewed_segments = stored(_with_segment_bytes(skewed_segments, texts, unit))
        # A second copy is enough to mark all of a segment's windows as duplicates.
        segment_texts = skewed_segments.unionAll(
            skewed_segments.where("copies > 1")
        ).select(*_SEGMENT, "data")
        segment_texts = segment_texts.toDF(*_TEXT, "data")
        skewed_spans = _find_duplicate_spans(
            segment_texts, unit, length, anchor_lengths[1:], shard_bytes
        )
        spans = spans.unionAll(
            _merge_spans(skewed_spans).select(*_TEXT, F.inline("removed"))
        )
    counts = distinct_segments.withColumnRenamed("copies", "count")
    return salted_join(
        segments, spans, _SEGMENT, _POSITION_COLUMNS, counts=counts
    ).selectExpr(*_TEXT, "start + first AS start", "start + stop AS end")


def _build_segments(
    texts: DataFrame, unit: _Unit, length: int, anchor_length: int
) -> DataFrame:
    """Return each segment's position, size, anchor hash, content digest and anchor count."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for chunk in slice_texts(batch["data"]):
                data, offsets = unit.hashes(chunk)
                if np.diff(offsets).max() >= length:
                    rows, columns = _split_segments(
                        data, offsets, length, anchor_length
                    )
                    keys = {name: batch[name].take(row_offset + rows) for name in _TEXT}
                    yield pa.record_batch(keys | columns)
                row_offset += len(chunk)

    schema = "id long, version long, start long, size long, anchor long, digest long, anchors long"
    return texts.where(F.octet_length("data") >= length).mapInArrow(
        segment_batches, schema
    )


def _split_segments(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_length: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    # One byte per symbol is enough for content-defined anchor selection.
    change_points, anchor_starts = _find_anchor_changes(
        data.astype(np.uint8, copy=False), length, anchor_length
    )
    starts = np.sort(np.concatenate([change_points, offsets[:-1]]))
    rows = np.searchsorted(offsets, starts, "right") - 1
    is_valid_start = mark_run_starts(starts) & (starts + length <= offsets[rows + 1])
    starts = starts[is_valid_start]
    rows = rows[is_valid_start]
    anchor_starts = anchor_starts[np.searchsorted(change_points, starts, "right") - 1]
    anchors = _hash_segments(data, anchor_starts, anchor_starts + anchor_length)

    is_run_start = mark_run_starts(rows, anchors)
    chunk_ids = (
        starts - np.maximum.accumulate(starts * is_run_start)
    ) // _SEGMENT_WINDOWS
    first_indices = np.flatnonzero(is_run_start | mark_run_starts(chunk_ids))
    anchor_counts = np.diff(first_indices, append=len(starts))
    starts = starts[first_indices]
    rows = rows[first_indices]
    ends = np.minimum(np.append(starts[1:], len(data)) + length - 1, offsets[rows + 1])
    return rows, {
        "start": starts - offsets[rows],
        "size": ends - starts,
        "anchor": anchors[first_indices],
        "digest": _hash_segments(data, starts, ends),
        "anchors": anchor_counts,
    }


def _find_anchor_changes(
    data: np.ndarray, length: int, anchor_length: int
) -> np.ndarray:
    """Return the window starts where the anchor position changes, and the new anchor positions.

    An anchor starts at the window's minimizer: its leftmost minimum hash of up to eight bytes. Each
    hash stores its position in the low bits, so a sliding minimum also yields the position.
    """
    n_candidates = length - anchor_length + 1
    chunk_changes = []
    for chunk_start in range(0, len(data) - length + 1, _SCAN_BYTES):
        chunk = data[chunk_start : chunk_start + _SCAN_BYTES + length - 1]
        hashes = eight_byte_view(chunk)[: len(chunk) - anchor_length + 1]
        hashes = (hashes << 8 * max(0, 8 - anchor_length)) * np.uint64(
            0x9E3779B97F4A7C15
        )
        hashes = hashes >> 32 << 32 | np.arange(
            chunk_start, chunk_start + len(hashes), dtype=np.uint64
        )
        n_covered = 1
        while step := min(n_covered, n_candidates - n_covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            n_covered = n_covered + step
        changes = np.flatnonzero(mark_run_starts(hashes))
        chunk_changes.append(
            [chunk_start + changes, (hashes[changes] & 0xFFFFFFFF).view(np.int64)]
        )
    changes = np.hstack(chunk_changes)
    return changes[:, mark_run_starts(changes[1])]


def _hash_segments(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    segments = map(
        memoryview(data).__getitem__, map(slice, starts.tolist(), ends.tolist())
    )
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, segments), np.uint64, len(starts)
    ).view(np.int64)


def _with_segment_bytes(
    segments: DataFrame, texts: DataFrame, unit: _Unit
) -> DataFrame:
    """Extract each segment's bytes from its text. Only referenced texts are shuffled, once each."""
    segments_by_text = segments.groupBy(*_TEXT).agg(
        F.collect_list(F.array(*_SEGMENT, "copies", "start", "size")).alias("wanted")
    )

    def extract_segments(symbols: Column) -> Column:
        return F.transform(
            "wanted",
            lambda seg: F.struct(
                seg[0], seg[1], seg[2], unit.part(symbols, seg[3], seg[4])
            ),
        )

    referenced_texts = lookup_join(
        texts, segments.select(*_TEXT).distinct(), _TEXT, "left_semi"
    )
    extracted = referenced_texts.join(segments_by_text, _TEXT).select(
        F.inline(let(unit.symbols(F.col("data")), extract_segments))
    )
    return extracted.toDF(*_SEGMENT, "copies", "data")


def _search_shard(shard: pa.RecordBatch, unit: _Unit, length: int) -> pa.RecordBatch:
    """Find the runs of duplicate windows in each segment of a shard using a suffix array.

    Suffixes with a common prefix of ``length`` symbols are adjacent in the array. Only those that
    start a full window within their segment are counted, weighted by the segment's occurrence
    count. If every segment of an anchor occurs at least twice, suffix order cannot affect the
    result, so those segments skip the suffix sort.
    """
    keys = [shard[name].to_numpy() for name in _SEGMENT]
    order = np.lexsort(keys)
    shard = shard.take(order[mark_run_starts(*(key[order] for key in keys))])
    data, offsets = unit.ids(shard["data"])
    window_counts = np.diff(offsets) - length + 1
    copies = np.zeros(len(data), np.int8)
    copies[concat_ranges(offsets[:-1], window_counts)] = np.repeat(
        np.minimum(shard["copies"], 2), window_counts
    )
    is_duplicate = copies > 1

    anchors = shard["anchor"].to_numpy()
    needs_search = np.isin(anchors, anchors[shard["copies"].to_numpy() == 1])
    positions = np.flatnonzero(np.repeat(needs_search, np.diff(offsets)))
    data, copies = data[positions], copies[positions]
    suffixes = build_suffix_array(data)
    group_ids = np.cumsum(
        (compute_permuted_lcp(data, suffixes) < length).take(suffixes), dtype=np.int32
    )
    window_ranks = copies.take(suffixes).nonzero()[0]
    starts = suffixes[window_ranks]
    group_ids = group_ids[window_ranks]
    is_duplicate[
        positions[starts[np.bincount(group_ids, copies[starts])[group_ids] > 1]]
    ] = True

    starts = np.flatnonzero(is_duplicate)
    rows = np.searchsorted(offsets, starts, "right") - 1
    is_run_start = mark_run_starts(rows, starts - np.arange(len(starts)))
    first, last, rows = (
        starts[is_run_start],
        starts[np.roll(is_run_start, -1)],
        rows[is_run_start],
    )
    spans = {"first": first - offsets[rows], "stop": last + length - offsets[rows]}
    return pa.record_batch({name: shard[name].take(rows) for name in _SEGMENT} | spans)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent spans into a sorted ``removed`` array."""
    window_spec = Window.partitionBy(*_TEXT).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        spans.distinct()
        .withColumn("begins", F.coalesce(F.col("start") > prev_max_end, F.lit(True)))
        .withColumn("run", F.count_if("begins").over(window_spec))
        .groupBy(*_TEXT, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
    )
    return merged.groupBy(*_TEXT).agg(
        F.sort_array(F.collect_list("span")).alias("removed")
    )


def _slice_between_spans(data: Column, spans: Column) -> Column:
    """Return the bytes between spans as unvalidated strings, so one call can concatenate them."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.octet_length(data).cast("long"))

    def slice_gaps(text_bytes: Column) -> Column:
        return F.zip_with(
            starts,
            ends,
            lambda start, end: _slice_bytes(text_bytes, start, end).cast("string"),
        )

    return let(data, slice_gaps)


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return F.substring(data, (start + 1).cast("int"), (end - start).cast("int"))
