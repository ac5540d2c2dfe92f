"""A packed shuffle of numeric values by integer key, used to join texts with a weight table.

Keys are mixed and then range-partitioned. Each task sends each partition one row of compressed
arrays, which takes a fraction of the time and space of one row per key.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    mark_run_starts,
    flatten_bytes,
    lengths_to_offsets,
    shard_count,
    slice_texts,
)
from tickloom.llm.scratch import stored_for_now, materialize_sequentially

# Maximum number of passes for a large join. Each covers a subset of the keys to save disk space.
PASSES = 3

# Maps texts to all key occurrences, the text index of each occurrence, and the word count per text.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]

# A prime modulus distributes keys uniformly, even if they are multiples of a power of two.
_PRIME = 1_000_000_007
_KEY_BITS = 63
# Fibonacci hashing multiplier for the key range. It is odd, so the multiplication is invertible.
_MIXER = 0x4F1BBCDCBFA53E0B
# Partition size in shards. Partitions are larger because each returns a sum for nearly every text.
_PART_SHARDS = 3
# Text indices within a shard must fit in 16 bits.
_SHARD_TEXTS = 2**16
# Approximate size of a text chunk whose keys fit in the CPU cache.
_RUN_BYTES = 2**18
_ASKED = "part long, key binary, uses binary, row binary, shard long, digest binary, words binary"
_ANSWERED = (
    "part long, shard long, digest binary, words binary, row binary, total binary"
)


class WeightLookup:
    """In-memory weight lookup. Weights of duplicate keys are summed; missing keys map to 0."""

    def __init__(self, keys: np.ndarray, weights: np.ndarray):
        keys, order = sort_with_indices(keys)
        starts = np.flatnonzero(mark_run_starts(keys))
        self._keys = np.append(keys[starts], np.iinfo(np.int64).max)
        self._weights = np.append(np.add.reduceat(weights[order], starts), 0.0)

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return the weight of each key."""
        indices = np.searchsorted(self._keys, keys)
        return self._weights[indices] * (self._keys[indices] == keys)


def text_digest() -> Column:
    """Return the digest that identifies a ``text`` in ``weight_sums``. Null is treated as empty."""
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def weight_sums(
    docs: DataFrame,
    keys_of: KeyExtractor,
    weights: DataFrame,
    shard_bytes: int = 2**23,
    max_passes: int = PASSES,
    n_weights: int | None = None,
) -> DataFrame:
    """Return each distinct text's ``digest``, word count (``words``) and ``total`` key weight.

    ``weights`` has a non-negative ``key`` and a ``weight``, interpreted as in ``WeightLookup``.
    Texts are not shuffled: each shard sends its key occurrences to the partitions and receives
    partial sums. Both tables are read once per pass. ``shard_bytes`` sets the size of shards and
    partitions. Pass ``n_weights``, the row count of ``weights``, to avoid counting them here.
    """
    n_weights = weights.count() if n_weights is None else n_weights
    n_shards = max(
        shard_count(docs, shard_bytes), math.ceil(16 * n_weights / shard_bytes)
    )
    passes = min(max_passes, n_shards)
    n_partitions = math.ceil(n_shards / passes / _PART_SHARDS)
    texts = docs.select(
        text_digest().alias("digest"), F.make_valid_utf8("text").alias("text")
    )

    def pack_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches, shard_bytes):
            yield pack_partitions(
                n_partitions,
                mix_keys(batch["key"].to_numpy()),
                weight=batch["weight"].to_numpy(),
            )

    def compute_pass_sums(number: int) -> DataFrame:
        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard, digests, shard_texts in _iter_shards(batches, shard_bytes):
                chunks = _iter_pass_keys(shard_texts, keys_of, number, passes)
                keys, rows, word_counts = map(np.concatenate, zip(*chunks))
                requests = _partition_key_occurrences(keys, rows, n_partitions)
                yield pa.record_batch(
                    requests
                    | _build_shard_metadata(shard, digests, word_counts, n_partitions)
                )

        pass_weights = weights.where(F.col("key") % _PRIME % passes == number).select(
            "key", "weight"
        )
        pass_weights = pass_weights.mapInArrow(
            pack_weights, "part long, key binary, weight binary"
        )
        cogrouped = (
            texts.mapInArrow(build_requests, _ASKED)
            .groupBy("part")
            .cogroup(pass_weights.groupBy("part"))
        )
        responses_by_shard = cogrouped.applyInArrow(
            _lookup_partial_sums, _ANSWERED
        ).groupBy("shard")
        sums = responses_by_shard.applyInArrow(
            lambda responses: _merge_partial_sums(responses, n_partitions),
            "digest binary, words long, total double",
        )
        return sums.withColumn("pass", F.lit(number))

    total = sum(
        F.max(F.when(F.col("pass") == n, F.col("total"))) for n in range(passes)
    )
    with stored_for_now(*map(compute_pass_sums, range(passes))) as sums:
        return materialize_sequentially(
            sums.groupBy("digest", "words").agg(total.alias("total"))
        )


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Yield (start index, chunk) for cache-sized chunks of whole texts."""
    starts = np.flatnonzero(
        mark_run_starts(flatten_bytes(texts)[1][:-1] // _RUN_BYTES)
    ).tolist()
    for start, stop in zip(starts, [*starts[1:], len(texts)]):
        yield start, texts[start:stop]


def mix_keys(keys: np.ndarray) -> np.ndarray:
    """Hash keys bijectively over the non-negative 64-bit integers."""
    return keys * _MIXER & 2**_KEY_BITS - 1


def unmix_keys(keys: np.ndarray) -> np.ndarray:
    """Invert ``mix_keys``."""
    return keys * pow(_MIXER, -1, 2**_KEY_BITS) & 2**_KEY_BITS - 1


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort 64-bit keys and return them with their original indices.

    NumPy's sort is several times faster than argsort, so the indices are packed into the low bits
    and sorted with the keys. Only keys that differ solely in those bits need a second sort.
    """
    if _is_sorted(keys):
        return keys, np.arange(len(keys))
    index_mask = 2 ** len(keys).bit_length() - 1
    order = keys & ~index_mask | np.arange(len(keys))
    order.sort()
    order &= index_mask
    keys = keys.take(order)
    if _is_sorted(keys):
        return keys, order
    fixup_order = np.argsort(keys, kind="stable")
    return keys[fixup_order], order[fixup_order]


def pack_partitions(
    n_partitions: int, keys: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack keys from ``mix_keys`` and their columns into one row per non-empty partition."""
    keys, order = sort_with_indices(keys)
    bounds = _partition_bounds(keys, n_partitions)
    partition_ids = np.flatnonzero(np.diff(bounds))
    bounds = np.append(bounds[partition_ids], len(keys))
    packed = {
        name: _compress_segments(values[order], bounds)
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"part": partition_ids, "key": _compress_segments(keys, bounds, as_steps=True)}
        | packed
    )


def unpack_partition(part: pa.Table, **dtypes: type) -> list[np.ndarray]:
    """Unpack one partition from ``pack_partitions`` into sorted keys and the named columns."""
    keys = np.concatenate(
        [
            np.empty(0, np.int64),
            *_decompress_segments(part["key"], np.int64, as_steps=True),
        ]
    )
    keys, order = sort_with_indices(keys)
    columns = (
        [np.empty(0, dtype), *_decompress_segments(part[name], dtype)]
        for name, dtype in dtypes.items()
    )
    return [keys, *(np.concatenate(segments)[order] for segments in columns)]


def _is_sorted(keys: np.ndarray) -> bool:
    return bool((keys[:-1] <= keys[1:]).all())


def _assign_passes(keys: np.ndarray, passes: int) -> np.ndarray:
    """Return ``keys % _PRIME % passes`` using division, which is far faster than NumPy's modulo."""
    remainders = keys.astype(np.uint32) - (keys // _PRIME).astype(np.uint32) * _PRIME
    return remainders - remainders // passes * passes


def _partition_bounds(keys: np.ndarray, n_partitions: int) -> np.ndarray:
    """Return each partition's start offset in the sorted, mixed keys, plus the final end offset."""
    lower_bounds = np.arange(n_partitions) * ((2**_KEY_BITS - 1) // n_partitions)
    return np.append(np.searchsorted(keys, lower_bounds), len(keys))


def _compress_segments(
    values: np.ndarray, bounds: np.ndarray, as_steps: bool = False
) -> pa.Array:
    """Byte-shuffle and compress each segment, delta-encoding it first if ``as_steps`` is set."""
    codec, rows = pa.Codec("zstd"), []
    for start, stop in zip(bounds[:-1], bounds[1:]):
        segment = values[start:stop]
        segment = (
            np.diff(segment, prepend=values.dtype.type(0)) if as_steps else segment
        )
        byte_planes = (
            segment.view(np.uint8).reshape(-1, values.itemsize).T.copy().ravel()
        )
        rows.append(
            len(byte_planes).to_bytes(4) + codec.compress(byte_planes, asbytes=True)
        )
    return pa.array(rows, pa.binary())


def _decompress_segments(
    rows: pa.ChunkedArray, kind: type, as_steps: bool = False
) -> Iterator[np.ndarray]:
    codec = pa.Codec("zstd")
    for row in map(pa.BinaryScalar.as_py, rows):
        byte_planes = np.frombuffer(
            codec.decompress(row[4:], int.from_bytes(row[:4])), np.uint8
        )
        segment = (
            np.column_stack(byte_planes.reshape(np.dtype(kind).itemsize, -1))
            .ravel()
            .view(kind)
        )
        yield np.cumsum(segment, dtype=kind) if as_steps else segment


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[int, bytes, pa.Array]]:
    """Yield the id, digests and texts of each shard in a task.

    The id hashes the task's partition id and all its texts so far, so that partial sums from two
    task attempts that read the rows in different orders cannot be mixed up.
    """
    hasher = xxhash.xxh3_64(seed=TaskContext.get().partitionId())
    for batch in batches:
        offset = 0
        while offset < len(batch):
            for texts in slice_texts(
                batch["text"].slice(offset, _SHARD_TEXTS), shard_bytes
            ):
                digests = b"".join(
                    batch["digest"].slice(offset, len(texts)).to_pylist()
                )
                hasher.update(digests)
                yield hasher.intdigest() >> 1, digests, texts
                offset += len(texts)


def _iter_pass_keys(
    texts: pa.Array, keys_of: KeyExtractor, number: int, passes: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each text chunk, yield one pass's mixed keys, their row indices and the word counts."""
    for start, chunk in iter_text_chunks(texts):
        keys, rows, word_counts = keys_of(chunk)
        selected = np.flatnonzero(_assign_passes(keys, passes) == number)
        yield mix_keys(keys.take(selected)), rows.take(selected).astype(
            np.uint16
        ) + start, word_counts


def _partition_key_occurrences(
    keys: np.ndarray, rows: np.ndarray, n_partitions: int
) -> dict:
    """Pack each partition's distinct keys, their counts (``uses``) and each occurrence's row."""
    keys, order = sort_with_indices(keys)
    starts = np.append(np.flatnonzero(mark_run_starts(keys)), len(keys))
    keys = keys[starts[:-1]]
    bounds = _partition_bounds(keys, n_partitions)
    return {
        "part": np.arange(n_partitions),
        "key": _compress_segments(keys, bounds, as_steps=True),
        "uses": _compress_segments(np.diff(starts).astype(np.uint32), bounds),
        "row": _compress_segments(rows.take(order), starts[bounds], as_steps=True),
    }


def _build_shard_metadata(
    shard: int, digests: bytes, words: np.ndarray, size: int
) -> dict:
    """Build ``size`` rows with the shard id. Only one carries the digests and word counts."""
    indices = pa.array(np.zeros(size, int), mask=np.arange(size) != shard % size)
    return {
        "shard": np.full(size, shard),
        "digest": pa.array([digests]).take(indices),
        "words": pa.array([words.astype(np.int64).tobytes()]).take(indices),
    }


def _lookup_partial_sums(asked: pa.Table, offered: pa.Table) -> pa.Table:
    """Look up one partition's keys and return each shard's partial ``total`` per ``row``."""
    weights = WeightLookup(*unpack_partition(offered, weight=np.float64))
    rows = []
    totals = []
    for keys, counts, row_indices in zip(
        _decompress_segments(asked["key"], np.int64, as_steps=True),
        _decompress_segments(asked["uses"], np.uint32),
        _decompress_segments(asked["row"], np.uint16, as_steps=True),
    ):
        sums = np.bincount(row_indices, np.repeat(weights.of(keys), counts))
        rows.append(np.flatnonzero(sums).astype(np.uint16))
        totals.append(sums[rows[-1]])
    bounds = lengths_to_offsets([*map(len, rows)])
    rows = np.concatenate([np.uint16([]), *rows])
    totals = np.concatenate([np.float64([]), *totals])
    return (
        asked.select(["part", "shard", "digest", "words"])
        .append_column("row", _compress_segments(rows, bounds, as_steps=True))
        .append_column("total", _compress_segments(totals, bounds))
    )


def _merge_partial_sums(responses: pa.Table, n_partitions: int) -> pa.Table:
    if len(responses) != n_partitions:
        raise RuntimeError(
            "a retried task read other texts than before; store the input first"
        )
    digests, word_counts = (
        responses[name].drop_null()[0].as_py() for name in ("digest", "words")
    )
    responses, word_counts = responses.sort_by("part"), np.frombuffer(
        word_counts, np.int64
    )
    total = np.zeros(len(word_counts))
    for rows, sums in zip(
        _decompress_segments(responses["row"], np.uint16, as_steps=True),
        _decompress_segments(responses["total"], np.float64),
    ):
        total[rows] += sums
    digests = np.frombuffer(digests, "V32").tolist()
    return pa.table({"digest": digests, "words": word_counts, "total": total})
