"""Near-duplicate document detection with HyperMinHash sketches (Yu and Weber, 2017)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    TokenizedTexts,
    annotate_texts,
    to_binary_array,
    mark_run_starts,
    flatten_bytes,
    hash_ngrams,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
    splitmix64,
)
from tickloom.llm.graph import (
    PairPredicate,
    connected_components,
    spanning_links,
    with_roots,
)
from tickloom.operators.skew import lookup_join, salted_join
from tickloom.session import stored

# A 16-bit register holds the position of the leading 1 in a bucket's minimum hash, followed by the
# next bits of that hash.
_MANTISSA_BITS = 10
_HASH_BITS = 52
# A pair is verified unless its estimate is more than this many standard errors below the threshold.
_TOLERANCE = 5


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and locality-sensitive hashing (LSH) settings for near-duplicates.

    Two documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent``. With the default bands, a pair at exactly 80% shares no band
    about once in 300,000 times, and a pair at 85% once in 100 million. Lower thresholds need
    shorter bands. ``block_bytes`` sets how much sketch or text data is compared at a time and does
    not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_registers: int = 5
    block_bytes: int = 2**21

    @property
    def buckets(self) -> int:
        """The number of registers in a sketch."""
        return self.bands * self.band_registers


def find_near_duplicates(
    docs: DataFrame, config: Similarity = Similarity()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than one shingle uses
    all its words as a single shingle; a null or blank text has no shingles and is never linked.
    ``component_id`` is the smallest id in the connected component, and that document is kept.

    Documents with identical shingle sets are deduplicated first. The rest are candidates if they
    share an LSH band and their collision-corrected estimate is high enough. Each candidate cluster
    is then verified on the full sets, so a text is shuffled once rather than once per pair.

    Rows that share an id count as one document, linked through any of its texts, and all are
    returned. A row with a null id is never linked; it is kept, with a null ``component_id``.
    """
    schema = "n_shingles long, digest binary, registers binary"
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    sketches = stored(
        annotate_texts(
            texts, schema, lambda chunk: _compute_sketches(chunk, config)
        ).drop("text")
    )
    linkable = sketches.where("n_shingles > 0 AND id IS NOT NULL")
    unique_sketches = stored(
        linkable.groupBy("digest", "n_shingles", "registers").agg(
            F.min("id").alias("id"), F.count("*").alias("count")
        )
    )
    duplicate_groups = unique_sketches.where("count > 1").selectExpr(
        "digest", "count", "id AS root"
    )
    duplicates = salted_join(
        linkable, duplicate_groups, ["digest"], ["id"], counts=duplicate_groups
    )
    exact_links = duplicates.select("id", "root").distinct()

    clusters = with_roots(
        connected_components(_find_candidate_links(unique_sketches, config))
    )
    components = connected_components(
        _verify_candidates(texts, clusters, config).unionByName(exact_links)
    )
    return sketches.join(components, "id", "left").selectExpr(
        "id AS doc_id",
        "n_shingles",
        "nvl(root, id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: Similarity = Similarity()
) -> DataFrame:
    """Keep one row from each group of near-duplicates, with all its columns.

    Among rows that share an id, keep the one whose text sorts first. Keep all rows with a null id.
    """
    doc_statuses = find_near_duplicates(docs, config).groupBy("doc_id", "kept").count()
    duplicates = stored(
        doc_statuses.where("doc_id IS NOT NULL AND (NOT kept OR count > 1)")
    )
    deduplicated = lookup_join(
        docs, duplicates.select("doc_id"), ["doc_id"], "left_anti"
    )
    repeated_ids = duplicates.where("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        grouped = lookup_join(docs, repeated_ids, ["doc_id"], "left_semi").groupBy(
            "doc_id"
        )
        first_rows = grouped.agg(F.min_by(F.struct("*"), F.struct("text")).alias("row"))
        deduplicated = deduplicated.unionByName(first_rows.select("row.*"))
    return deduplicated.select(*(F.col(f"`{name}`") for name in docs.columns))


def _find_candidate_links(sketches: DataFrame, config: Similarity) -> DataFrame:
    """Link the sketches that share a band and are estimated to be similar."""

    def explode_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = compute_band_keys(_decode_registers(batch, config), config.bands)
            ids = np.repeat(batch["id"].to_numpy(), config.bands)
            yield pa.record_batch({"group": keys.ravel().view(np.int64), "id": ids})

    def build_sketch_predicate(batch: pa.RecordBatch) -> PairPredicate:
        registers = _decode_registers(batch, config)
        sizes = batch["n_shingles"].to_numpy()
        probs = _leading_zero_probabilities(sizes, config.buckets)
        threshold = config.percent / 100

        def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            max_overlap = np.minimum(sizes[left], sizes[right])
            mask = _meets_jaccard_threshold(
                max_overlap, sizes[left] + sizes[right], config.percent
            )
            left, right = left[mask], right[mask]
            estimate, n_occupied = _corrected_jaccard(
                registers[left], registers[right], probs[left], probs[right]
            )
            std_error = np.sqrt(max(threshold - threshold**2, 0.01) / n_occupied)
            mask[mask] = estimate >= threshold - _TOLERANCE * std_error
            return mask

        return is_candidate

    members = sketches.select("id", "registers").mapInArrow(
        explode_bands, "group long, id long"
    )
    members = members.withColumn("bytes", F.lit(2 * config.buckets).cast("long"))
    items = sketches.select("id", "n_shingles", "registers")
    return spanning_links(members, items, build_sketch_predicate, config.block_bytes)


def _verify_candidates(
    texts: DataFrame, clusters: DataFrame, config: Similarity
) -> DataFrame:
    """Link the documents in each cluster whose full shingle sets meet the Jaccard threshold."""

    def build_exact_predicate(batch: pa.RecordBatch) -> PairPredicate:
        hashes, sizes = compute_shingle_sets(batch["text"], config.shingle_words)
        _, shingle_ids, doc_freqs = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingle_ids] > 1
        shingle_ids, counts = shingle_ids[is_shared], segment_sums(is_shared, sizes)
        offsets = lengths_to_offsets(counts)
        index_keys = segment_ids(counts) * len(doc_freqs) + shingle_ids

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            size_sums = sizes[left] + sizes[right]
            mask = _meets_jaccard_threshold(
                np.minimum(counts[left], counts[right]), size_sums, config.percent
            )
            left, right = left[mask], right[mask]
            probe_keys = shingle_ids[concat_ranges(offsets[right], counts[right])]
            probe_keys += np.repeat(left * len(doc_freqs), counts[right])
            found = (
                index_keys.take(np.searchsorted(index_keys, probe_keys), mode="clip")
                == probe_keys
            )
            overlap = segment_sums(found, counts[right])
            mask[mask] = _meets_jaccard_threshold(
                overlap, size_sums[mask], config.percent
            )
            return mask

        return is_similar

    candidates = lookup_join(
        texts.where(F.col("text").rlike(r"\S")), clusters, ["id"]
    ).distinct()
    candidates = stored(
        candidates.withColumn("bytes", F.octet_length("text").cast("long"))
    )
    members = candidates.select(F.col("root").alias("group"), "id", "bytes")
    return spanning_links(
        members,
        candidates.select("id", "text"),
        build_exact_predicate,
        config.block_bytes,
    )


def _meets_jaccard_threshold(
    overlap: np.ndarray, size_sums: np.ndarray, percent: int
) -> np.ndarray:
    return 100 * overlap >= percent * (size_sums - overlap)


def compute_shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes in ascending order, and their counts."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    lengths = np.where(words.counts > 0, np.maximum(words.counts, n), 0)
    padded = np.zeros(lengths.sum(), np.uint64)
    padded[concat_ranges(lengths_to_offsets(lengths)[:-1], words.counts)] = (
        words.hashes()
    )
    hashes, counts = hash_ngrams(padded, lengths, n)
    hashes = splitmix64(hashes)
    for text_hashes in np.split(hashes, lengths_to_offsets(counts)[1:-1]):
        text_hashes.sort()
    is_first = mark_run_starts(segment_ids(counts), hashes)
    return hashes[is_first], segment_sums(is_first, counts)


def compute_sketch_registers(
    hashes: np.ndarray, sizes: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Encode each set's minimum hash per bucket as a 16-bit float; 0 marks an empty bucket."""
    min_hashes = np.full(len(sizes) * n_buckets, np.inf)
    bucket_indices = segment_ids(sizes) * n_buckets + (
        hashes % np.uint64(n_buckets)
    ).astype(np.int64)
    np.minimum.at(
        min_hashes,
        bucket_indices,
        ((hashes >> (64 - _HASH_BITS)) | 1).astype(np.float64),
    )
    is_occupied = np.isfinite(min_hashes)
    fraction, exponent = np.frexp(min_hashes[is_occupied])
    mantissa = ((2 * fraction - 1) * 2**_MANTISSA_BITS).astype(np.int32)
    registers = np.zeros(len(min_hashes), "<u2")
    registers[is_occupied] = (_HASH_BITS - exponent + 1) << _MANTISSA_BITS | mantissa
    return registers.reshape(-1, n_buckets)


def compute_band_keys(registers: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each band of each sketch.

    Sketches are densified first: each empty bucket copies the first occupied bucket in its own
    fixed random probe order, so that short texts do not match merely by sharing empty buckets.
    """
    n_buckets = registers.shape[1]
    values = np.arange(n_buckets, dtype=np.uint32) << 16 | registers
    rows, empty_buckets = np.nonzero(registers == 0)
    for probes in np.argsort(
        splitmix64(np.arange(1, n_buckets**2 + 1)).reshape(n_buckets, -1), axis=0
    ):
        fill_values = registers[rows, probes[empty_buckets]]
        values[rows, empty_buckets] = probes[empty_buckets] << 16 | fill_values
        rows = rows[fill_values == 0]
        empty_buckets = empty_buckets[fill_values == 0]
    keys = splitmix64(np.arange(1, n_bands + 1))
    for column in np.split(values, n_buckets // n_bands, axis=1):
        keys = splitmix64(keys ^ column)
    return keys


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity of pairs of sets from their registers and sizes."""
    probs = (
        _leading_zero_probabilities(sizes, left.shape[1])
        for sizes in (left_sizes, right_sizes)
    )
    return _corrected_jaccard(left, right, *probs)[0]


def _corrected_jaccard(
    left: np.ndarray, right: np.ndarray, left_probs: np.ndarray, right_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate and the number of occupied buckets."""
    n_buckets = left.shape[1]
    n_occupied = np.count_nonzero(left | right, axis=1)
    n_matches = n_occupied - np.count_nonzero(left != right, axis=1)
    expected_collisions = (
        n_buckets * np.vecdot(left_probs, right_probs) / 2**_MANTISSA_BITS
    )
    return (n_matches - expected_collisions) / n_occupied, n_occupied


def _leading_zero_probabilities(sizes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Return the distribution of a register's leading-zero count for each set size."""
    survival_probs = np.exp(-np.outer(sizes / n_buckets, 0.5 ** np.arange(32)))
    return np.diff(survival_probs, axis=1).astype(np.float32)


def _compute_sketches(texts: pa.Array, config: Similarity) -> tuple:
    hashes, sizes = compute_shingle_sets(texts, config.shingle_words)
    digests = [
        xxhash.xxh3_128_digest(text_hashes)
        for text_hashes in np.split(hashes, lengths_to_offsets(sizes)[1:-1])
    ]
    registers = compute_sketch_registers(hashes, sizes, config.buckets)
    offsets = np.arange(len(sizes) + 1) * config.buckets
    return sizes, digests, to_binary_array(registers.ravel(), offsets)


def _decode_registers(batch: pa.RecordBatch, config: Similarity) -> np.ndarray:
    return flatten_bytes(batch["registers"])[0].view("<u2").reshape(-1, config.buckets)
