"""Tests for tiled return correlations and partner grouping."""

import pytest

from tests.support import (
    assert_same_rows,
    get_data_dir,
    frame,
    load_expected_sql,
    run_sql,
    make_tick_series,
)
from tickloom.operators.comovement import assign_partner_groups, return_correlation
from tickloom.operators.ticks import filter_positive_ticks
from tickloom.sources.inputs import Inputs


def test_correlations_with_small_tiles_match_reference_sql(spark):
    data_dir = get_data_dir("sf0.01")
    ticks = filter_positive_ticks(Inputs(spark, data_dir).table("ticks"))
    expected = run_sql(load_expected_sql("return_correlation"), data_dir)
    assert_same_rows(return_correlation(ticks, symbols_per_tile=40), expected)


def test_correlation_is_null_for_constant_returns_and_accurate_for_low_variance(spark):
    closes = {
        "DOUBLING": [2**n for n in range(14)],
        "UP": [1e5 + n for n in range(14)],
        "UP TOO": [2e5 + 2 * n for n in range(14)],
    }
    pairs = return_correlation(make_tick_series(spark, closes, step=60)).collect()
    assert sorted(pairs) == [
        ("DOUBLING", "UP", 13, None),
        ("DOUBLING", "UP TOO", 13, None),
        ("UP", "UP TOO", 13, pytest.approx(1, abs=1e-12)),
    ]


def test_long_partner_chain_forms_one_connected_component(spark):
    chain_edges = [(f"S{n:02}", f"S{n + 1:02}") for n in range(39)] + [("S39", "S38")]
    other_edges = [("X", "Y"), ("Y", "X"), ("Z", None)]
    edges = frame(spark, chain_edges + other_edges, "symbol string, partner string")
    groups = assign_partner_groups(edges).groupBy("group_symbol", "group_size").count()
    assert sorted(groups.collect()) == [("S00", 40, 40), ("X", 2, 2), ("Z", 1, 1)]
