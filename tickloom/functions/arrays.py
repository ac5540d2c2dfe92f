"""Rolling statistics on NumPy arrays of concatenated series.

``row_number`` is each element's 1-based position in its series. A window frame covers the current
element and up to ``window`` preceding ones. Frames are merged from power-of-two blocks, which takes
log2(window) vectorized steps and avoids subtraction, so an all-zero frame sums to exactly 0.
"""

from collections.abc import Callable

import numpy as np


def solve_recurrence(decays: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Solve ``y[i] = decays[i] * y[i-1] + values[i]``; a decay of 0 resets the recurrence."""
    decays = decays.copy()
    values = values.copy()
    step = 1
    while step < len(values):
        values[step:] += decays[step:] * np.where(
            decays[step:] > 0, values[:-step], 0.0
        )
        decays[step:] *= decays[:-step]
        step *= 2
    return values


def series_diff(values: np.ndarray, row_number: np.ndarray) -> np.ndarray:
    """Return first differences, with 0 at the start of each series."""
    return np.where(row_number > 1, np.diff(values, prepend=values[:1]), 0.0)


def rolling_mean(values: np.ndarray, row_number: np.ndarray, window: int) -> np.ndarray:
    """Return the mean of each window frame."""
    return _reduce_frames(values, row_number, window, np.add) / np.minimum(
        row_number, window + 1
    )


def rolling_moments(
    values: np.ndarray, row_number: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the count, mean and sample standard deviation per frame. NaN marks missing values."""
    is_present = ~np.isnan(values)
    moments = np.stack(
        [is_present, np.where(is_present, values, 0.0), np.zeros(len(values))]
    )
    count, mean, m2 = _reduce_frames(moments, row_number, window, _merge_moments)
    variance = m2 / np.where(count > 1, count - 1, np.nan)
    return count, np.where(count > 0, mean, np.nan), np.sqrt(variance)


def _merge_moments(older: np.ndarray, newer: np.ndarray) -> np.ndarray:
    """Combine counts, means and sums of squared deviations (Chan, Golub and LeVeque, 1979)."""
    count = older[0] + newer[0]
    delta = newer[1] - older[1]
    mean_shift = delta * (newer[0] / np.maximum(count, 1))
    return np.stack(
        [
            count,
            older[1] + mean_shift,
            older[2] + newer[2] + mean_shift * (delta * older[0]),
        ]
    )


def _reduce_frames(
    blocks: np.ndarray, row_number: np.ndarray, window: int, merge: Callable
) -> np.ndarray:
    def lag(offset: int) -> np.ndarray:
        return np.where(row_number > offset, np.roll(blocks, offset, axis=-1), 0.0)

    frames, frame_size = blocks, 1
    for bit in range(window.bit_length()):
        if bit:
            blocks = merge(lag(2 ** (bit - 1)), blocks)
        if window >> bit & 1:
            frames = merge(lag(frame_size), frames)
            frame_size = frame_size + 2**bit
    return frames
