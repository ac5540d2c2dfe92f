"""Suffix arrays by induced sorting (SA-IS; Nong, Zhang and Chan, 2009) and permuted LCP arrays."""

import numpy as np

from tickloom.llm.batches import mark_run_starts, concat_ranges, segment_sums

# Smaller batches are induced in a Python loop, which is faster than calling NumPy.
_MIN_BATCH_SIZE = 48


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte or word id array, in suffix order."""
    text = np.zeros(len(data) + 1, np.int32)
    text[:-1] = data
    text[:-1] += 1
    return _sort_suffixes(text)[1:]


def compute_permuted_lcp(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the permuted longest common prefix (LCP) array, indexed by text position.

    Each value is the number of leading symbols a suffix shares with its predecessor in sort order.
    If both follow the same symbol, the value is one less than at the previous position. Only the
    remaining pairs are compared (Kärkkäinen, Manzini and Puglisi, 2009), eight bytes at a time.
    """
    size, step = len(data), 8 // data.itemsize
    predecessor = np.full(size, size, np.int32)
    predecessor[suffixes[1:]] = suffixes[:-1]
    is_reducible = (
        (np.roll(data, 1) == data.take(predecessor - 1))
        & (predecessor > 0)
        & (predecessor < size)
    )
    is_reducible[:1] = False
    blocks = eight_byte_view(data.view(np.uint8))[:: data.itemsize]
    match_ends = np.zeros(size, np.int64)
    match_starts = np.flatnonzero(~is_reducible)
    pos = match_starts
    pred_pos = predecessor[match_starts].astype(np.int64)
    while len(match_starts):
        diff_bits = blocks[pos] ^ blocks[pred_pos]
        n_matched = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // (
            8 * data.itemsize
        )
        n_matched = np.minimum(n_matched, size - np.maximum(pos, pred_pos))
        match_ends[match_starts] = pos + n_matched
        active = np.flatnonzero(n_matched == step)
        match_starts = match_starts[active]
        pos = pos[active] + step
        pred_pos = pred_pos[active] + step
    return np.maximum.accumulate(match_ends) - np.arange(size)


def eight_byte_view(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, including the end offset."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of an integer array that ends with a unique 0 sentinel."""
    sizes = np.bincount(text)
    if sizes.max() == 1:
        suffixes = np.empty(len(text), np.int32)
        suffixes[np.cumsum(sizes)[text] - 1] = np.arange(len(text))
        return suffixes
    run_starts = np.flatnonzero(mark_run_starts(text))
    is_s_run = np.append(np.diff(text[run_starts]) > 0, True)
    is_s_type = np.repeat(is_s_run, np.diff(run_starts, append=len(text)))
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_positions = np.flatnonzero(is_lms)
    buckets = _Buckets(text, is_s_type, sizes)

    substring_order = buckets.induce(lms_positions[np.argsort(text[lms_positions])])
    lms_indices = np.cumsum(is_lms, dtype=np.int32) - 1
    lms_order = lms_indices.take(substring_order.compress(is_lms.take(substring_order)))
    reduced_text = np.empty(len(lms_positions), np.int32)
    lengths = np.diff(lms_positions, append=len(text) - 1) + 1
    reduced_text[lms_order] = _rank_substrings(
        text, lms_positions[lms_order], lengths[lms_order]
    )
    return buckets.induce(lms_positions[_sort_suffixes(reduced_text)])


def _rank_substrings(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Assign zero-based dense ranks to sorted substrings, so equal substrings share a rank."""
    is_new = mark_run_starts(lengths)
    same_length = np.flatnonzero(~is_new)
    positions = concat_ranges(starts[same_length], lengths[same_length])
    prev_positions = positions + np.repeat(
        starts[same_length - 1] - starts[same_length], lengths[same_length]
    )
    is_new[same_length] = (
        segment_sums(
            text.take(positions) != text.take(prev_positions), lengths[same_length]
        )
        > 0
    )
    return np.cumsum(is_new) - 1


class _Buckets:
    """Suffix buckets by first symbol, with L-type (larger than the next suffix) before S-type."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray, sizes: np.ndarray):
        self._text, self._ends = text, np.cumsum(sizes)
        self._starts = self._ends - sizes
        l_counts = np.bincount(text[~is_s_type], minlength=len(sizes))
        is_l_region = np.tile([True, False], len(sizes))
        self._holds_larger = np.repeat(
            is_l_region, np.column_stack([l_counts, sizes - l_counts]).ravel()
        )
        # For each position, the preceding symbol if it starts a suffix of that type, otherwise 0.
        self._larger_before = np.roll(text * ~is_s_type, 1)
        self._smaller_before = np.roll(text * is_s_type, 1)

    def induce(self, lms_positions: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the order of the leftmost S-type (LMS) suffixes."""
        size = len(self._text)
        symbols = self._text[lms_positions][::-1]
        suffixes = np.zeros(size, np.int32)
        suffixes[self._ends[symbols] - 1 - _ranks_in_runs(symbols)] = lms_positions[
            ::-1
        ]
        _induce_sort(
            suffixes, self._holds_larger, self._larger_before, self._starts.copy()
        )
        reversed_suffixes = suffixes[::-1].copy()
        is_unfilled = ~self._holds_larger[::-1]
        is_unfilled[-1] = False
        _induce_sort(
            reversed_suffixes, is_unfilled, self._smaller_before, size - self._ends
        )
        return reversed_suffixes[::-1]


def _induce_sort(
    suffixes: np.ndarray,
    is_unfilled: np.ndarray,
    prev_symbols: np.ndarray,
    heads: np.ndarray,
) -> None:
    """Scan ``suffixes`` once, inserting each entry's text predecessor at the head of its bucket.

    Entries before the next unfilled slot are final, so they are processed as one batch.
    """
    unfilled_flags = bytearray(is_unfilled.tobytes() + b"\1")
    is_unfilled = np.frombuffer(unfilled_flags, bool)
    suffix_view = memoryview(suffixes)
    prev_symbol_view = memoryview(prev_symbols)
    head_view = memoryview(heads)
    batch_start = 0
    while batch_start < len(suffixes):
        batch_end = unfilled_flags.find(1, batch_start)
        if batch_end - batch_start < _MIN_BATCH_SIZE:
            for position in suffix_view[batch_start:batch_end]:
                if symbol := prev_symbol_view[position]:
                    slot = head_view[symbol]
                    suffix_view[slot], unfilled_flags[slot], head_view[symbol] = (
                        position - 1,
                        0,
                        slot + 1,
                    )
        else:
            batch = suffixes[batch_start:batch_end]
            symbols = prev_symbols.take(batch)
            active = symbols.nonzero()[0]
            keys = symbols.take(active).astype(np.int64) << 32 | active
            keys.sort()
            symbols = keys >> 32
            slots = heads.take(symbols) + _ranks_in_runs(symbols)
            suffixes[slots] = batch.take(keys & 0xFFFFFFFF) - 1
            is_unfilled[slots] = False
            np.add.at(heads, symbols, 1)
        batch_start = batch_end


def _ranks_in_runs(symbols: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run of equal values."""
    indices = np.arange(len(symbols))
    run_starts = indices.copy()
    run_starts[1:] *= symbols[1:] != symbols[:-1]
    return indices - np.maximum.accumulate(run_starts)
