"""Working on a whole Arrow batch of texts at once, as flat arrays with row offsets."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2**21


def annotate_texts(
    docs: DataFrame, schema: str, describe: Callable[[pa.Array], Sequence]
) -> DataFrame:
    """Add the columns that ``describe`` computes from slices of texts, without a shuffle.

    Only ``text`` goes to Python. Null counts as empty, and broken UTF-8 as replacement characters.
    """
    fields = StructType.fromDDL(schema)
    types = to_arrow_schema(fields)

    @F.arrow_udf(fields)
    def described(texts: pa.Array) -> pa.Array:
        parts = [
            pa.record_batch(list(describe(part)), schema=types)
            for part in slice_texts(texts)
        ]
        return pa.concat_arrays([part.to_struct_array() for part in parts])

    added = F.inline(F.array(described(F.make_valid_utf8("text"))))
    return docs.drop(*fields.names).select("*", added)


def shard_count(docs: DataFrame, shard_bytes: int = 2**23) -> int:
    """Return into how many shards to deal rows so that each holds about ``shard_bytes`` of text."""
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0]
    return math.ceil((size or 1) / shard_bytes)


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield runs of whole texts of at most ``max_bytes``, or one longer text. Null is empty."""
    texts = texts.fill_null("")
    _, offsets = flatten_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(
            first + 1, np.searchsorted(offsets, offsets[first] + max_bytes, "right") - 1
        )
        yield texts[first:last]
        first = last
    _release_memory()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_bytes: int = SLICE_BYTES // 2
) -> Iterator[pa.RecordBatch]:
    """Cut a partition that is sorted by ``key`` anew, so that no key spans two batches."""
    held, size, last_key = [], 0, None
    for batch in filter(len, batches):
        step = max(1, len(batch) * min_bytes // (4 * batch.nbytes))
        for part in (batch.slice(first, step) for first in range(0, len(batch), step)):
            keys = part[key].to_numpy()
            if size >= min_bytes and keys[-1] != last_key:
                cut = int(np.argmax(keys != last_key))
                yield pa.concat_batches([*held, part.slice(0, cut)])
                held, size, part = [], 0, part.slice(cut)
            held.append(part)
            size, last_key = size + part.nbytes, keys[-1]
    if held:
        yield pa.concat_batches(held)
    _release_memory()


def _release_memory() -> None:
    """Give freed memory back to the system. Idle workers would otherwise each keep their peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of all strings end to end, and the offsets at which they start and end."""
    values = values.cast(pa.large_binary())
    _, bounds, data = values.buffers()
    offsets = np.frombuffer(bounds, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the raw bytes of each stretch of a flat array."""
    bounds = (offsets * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return where consecutive stretches of these lengths start, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return for each element of such stretches the number of its stretch."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the positions of several stretches, one stretch after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive stretches of the given lengths; an empty one gives 0."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(lengths), *values.shape[1:]), kind)
    filled = lengths > 0
    sums[filled] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][filled], dtype=kind
    )
    return sums


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Mark the first element, and each that differs from the one before in any of the columns."""
    marks = np.ones(len(columns[0]), bool)
    marks[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return marks


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers one to one, with the finalizer of SplitMix64."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(factor)
    return values ^ (values >> 31)


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    raw = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


class TokenizedTexts:
    """The runs of characters other than ASCII white space in some texts.

    ``ids`` holds the words of all texts in order, as places in ``vocabulary``. ``counts`` tells how
    many belong to each text, and ``offsets`` where they start.
    """

    def __init__(self, texts: pa.Array):
        parts = pc.ascii_split_whitespace(texts)
        coded = parts.flatten().dictionary_encode()
        ids = coded.indices.to_numpy()
        is_word = ids != coded.dictionary.index("").as_py()
        self.vocabulary: pa.Array = coded.dictionary
        self.ids = ids[is_word]
        self.counts = segment_sums(is_word, parts.value_lengths().to_numpy())
        self.offsets = lengths_to_offsets(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        return hash_strings(self.vocabulary)[self.ids]


def hash_ngrams(
    hashes: np.ndarray, counts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each ``n`` consecutive elements of a text. Also return how many each text has."""
    found = np.maximum(counts - n + 1, 0)
    total = max(len(hashes) - n + 1, 0)
    joined = hashes[:total].astype(np.uint64)
    for step in range(1, n):
        joined *= np.uint64(0x9E3779B97F4A7C15)
        joined += hashes[step : step + total]
    inside = np.ones(len(hashes), bool)
    inside[concat_ranges(lengths_to_offsets(counts)[:-1] + found, counts - found)] = (
        False
    )
    return joined[inside[:total]], found
