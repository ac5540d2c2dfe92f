"""Vectorized word tokenization and hashing over byte offsets, without building a vocabulary."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickloom.llm.batches import flatten_bytes


class WordSpans:
    """The same words as ``TokenizedTexts``, as byte offsets ``starts`` and ``ends`` into ``data``.

    ``counts`` holds the number of words in each text.
    """

    def __init__(self, texts: pa.Array):
        space = pa.scalar(" ", texts.type)
        empty = pa.scalar("", texts.type)
        data, text_offsets = flatten_bytes(
            pc.binary_join_element_wise(texts, space, empty)
        )
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=True))
        self.data = data
        self.starts = boundaries[:-1:2].copy()
        self.ends = boundaries[1::2].copy()
        self.counts = np.diff(np.searchsorted(self.starts, text_offsets))
        buffers = pa.py_buffer(boundaries), pa.py_buffer(data)
        self._words_and_gaps = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, *buffers
        )

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as strings."""
        return self._words_and_gaps.take(2 * indices)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each byte span, matching ``hash_strings``.

    The library's per-call overhead far exceeds the cost of hashing a word, so spans of up to 16
    bytes use a vectorized implementation. Its constants follow the XXH3 specification for seed 0.
    """
    sizes = ends - starts
    hashes = np.empty(len(starts), np.uint64)
    for min_size, max_size, hash_fn in (
        (1, 3, _hash_tiny),
        (4, 8, _hash_short),
        (9, 16, _hash_medium),
    ):
        indices = np.flatnonzero((sizes >= min_size) & (sizes <= max_size))
        if len(indices):
            hashes[indices] = hash_fn(data, starts.take(indices), sizes.take(indices))
    fallback_indices = np.flatnonzero((sizes == 0) | (sizes > 16))
    raw_bytes = data.tobytes()
    spans = zip(starts[fallback_indices].tolist(), ends[fallback_indices].tolist())
    hashes[fallback_indices] = [
        xxhash.xxh3_64_intdigest(raw_bytes[start:end]) for start, end in spans
    ]
    return hashes


def _hash_tiny(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    first, middle, last = (
        _read(data, starts + offset, 1) for offset in (0, sizes >> 1, sizes - 1)
    )
    acc = (first << 16 | middle << 24 | last | sizes.view(np.uint64) << 8) ^ 0x87275A9B
    acc *= 0xC2B2AE3D27D4EB4F
    acc = (acc ^ acc >> 29) * 0x165667B19E3779F9
    return acc ^ acc >> 32


def _hash_short(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    acc = (
        _read(data, starts, 4) << 32 | _read(data, starts + sizes - 4, 4)
    ) ^ 0xC73AB174C5ECD5A2
    acc ^= (acc << 49 | acc >> 15) ^ (acc << 24 | acc >> 40)
    acc *= 0x9FB21C651E98DF25
    acc ^= (acc >> 35) + sizes.view(np.uint64)
    acc *= 0x9FB21C651E98DF25
    return acc ^ acc >> 28


def _hash_medium(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    first = _read(data, starts, 8) ^ 0x6782737BEA4239B9
    last = _read(data, starts + sizes - 8, 8) ^ 0xAF56BC3B0996523A
    folded = (first * last) ^ _multiply_high64(first, last)
    acc = sizes.view(np.uint64) + first.byteswap() + last + folded
    acc = (acc ^ acc >> 37) * 0x165667919E3779F9
    return acc ^ acc >> 32


def _read(data: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Read a little-endian unsigned integer of ``size`` bytes at each of ``offsets``."""
    uint_view = np.ndarray(len(data) - size + 1, f"<u{size}", data, strides=1)
    return uint_view[offsets].astype(np.uint64, copy=False)


def _multiply_high64(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the upper 64 bits of each 128-bit product."""
    low_mask = 2**32 - 1
    left_low = left & low_mask
    left_high = left >> 32
    right_low = right & low_mask
    right_high = right >> 32
    middle = left_high * right_low + (left_low * right_low >> 32)
    carry = (left_low * right_high + (middle & low_mask)) >> 32
    return left_high * right_high + (middle >> 32) + carry
