"""Tests for the NumPy helpers against pure-Python reference implementations."""

import statistics

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tickloom.functions.arrays import (
    series_diff,
    rolling_mean,
    rolling_moments,
    solve_recurrence,
)

price_strategy = st.integers(-(10**9), 10**9).map(lambda cents: cents / 100)
windows = st.integers(1, 40)
property_settings = settings(deadline=None, derandomize=True, database=None)


def several(value_strategy):
    return st.lists(
        st.lists(value_strategy, min_size=1, max_size=50), min_size=1, max_size=4
    )


def concat_series(series):
    row_numbers = [np.arange(1, len(values) + 1) for values in series]
    return np.concatenate(series), np.concatenate(row_numbers)


def rolling_frames(series, window):
    return [
        values[:end][-window - 1 :]
        for values in series
        for end in range(1, len(values) + 1)
    ]


@property_settings
@given(several(price_strategy), windows)
def test_rolling_mean_matches_reference(series, window):
    expected = [statistics.mean(frame) for frame in rolling_frames(series, window)]
    assert rolling_mean(*concat_series(series), window) == pytest.approx(
        expected, abs=1e-7
    )


@property_settings
@given(several(price_strategy | st.just(np.nan)), windows)
def test_rolling_moments_ignores_nans(series, window):
    non_nan_frames = [
        [value for value in frame if not np.isnan(value)]
        for frame in rolling_frames(series, window)
    ]
    count, mean, stddev = rolling_moments(*concat_series(series), window)
    assert list(count) == [len(frame) for frame in non_nan_frames]
    expected_means = [
        statistics.mean(frame) if frame else np.nan for frame in non_nan_frames
    ]
    assert mean == pytest.approx(expected_means, abs=1e-7, nan_ok=True)
    expected_stddevs = [
        statistics.stdev(frame) if frame[1:] else np.nan for frame in non_nan_frames
    ]
    assert stddev == pytest.approx(expected_stddevs, abs=1e-7, nan_ok=True)


@property_settings
@given(
    st.lists(
        st.tuples(st.sampled_from([0.0, 0.5, 0.9, 1.0]), price_strategy), min_size=1
    )
)
def test_solve_recurrence_matches_reference(steps):
    expected = [0.0]
    for decay, value in steps:
        expected.append(decay * expected[-1] + value)
    assert solve_recurrence(*np.array(steps).T) == pytest.approx(expected[1:], abs=1e-6)


def test_outlier_causes_no_rounding_error_after_leaving_window():
    values, row_numbers = concat_series([[1e18, 0.1, 0.1, 0.1, 0.1, 0.1]])
    assert rolling_moments(values, row_numbers, 2)[2][-1] == 0
    assert (
        rolling_mean(np.abs(series_diff(values, row_numbers)), row_numbers, 2)[-1] == 0
    )


def test_overflow_does_not_propagate_across_series():
    assert list(
        solve_recurrence(np.array([0, 0.5, 0, 0.5]), np.array([np.inf, 1, 2, 1]))[2:]
    ) == [2, 2]
