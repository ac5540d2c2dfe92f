"""Tests for technical indicators against known reference values."""

import random

import pytest

from tests import by_hand
from tests.support import assert_same_rows, collect_rows, make_tick_series
from tickloom.operators import indicators
from tickloom.operators.blocks import split
from tickloom.operators.indicators import Windows, technical_indicators
from tickloom.operators.scans import scan

CLOSES = [10, 12, 11, 14, 13, 13, 15, 16]
SHORT_WINDOWS = Windows(rsi=2, bollinger=2, short=2, long=4, signal=2)
EXPECTED_INDICATORS = {
    "rsi": [None, None, 66.666667, 83.333333, 60, 75, 66.666667, None],
    "bb_mid": [10, 11, 11, 12.333333, 12.666667, 13.333333, 13.666667, 14.666667],
    "bb_high": [
        None,
        13.828427,
        13,
        15.388384,
        15.721717,
        14.488034,
        15.976068,
        17.721717,
    ],
    "ema_short": [
        10,
        12,
        11.333333,
        13.111111,
        13.037037,
        13.012346,
        14.337449,
        15.445816,
    ],
    "ema_long": [10, 12, 11, 14, 13.6, 13.36, 14.016, 14.8096],
    "macd_signal": [0, 0, 0.111111, -0.185185, -0.37284, -0.599835, -0.19639, 0.203337],
}


def values(df, column):
    return [row[column] for row in collect_rows(df, "seq")]


def test_indicators_match_hand_calculated_values(spark):
    rows = collect_rows(
        technical_indicators(make_tick_series(spark, {"A": CLOSES}), SHORT_WINDOWS),
        "seq",
    )
    for column, expected in EXPECTED_INDICATORS.items():
        assert [row[column] for row in rows] == pytest.approx(expected, abs=1e-6)


def test_default_windows_at_warm_up_boundaries(spark):
    ticks = make_tick_series(spark, {"A": [100 + 7 * n % 11 for n in range(1, 41)]})
    expected_by_tick = {
        12: (50, 111.595767, 0, 0),
        13: (46.666667, 111.271629, 3.384615, 0.338462),
        15: (49.295775, 111.760593, 0.796086, 0.112153),
        16: (46.666667, 111.563235, 4.058226, 0.517976),
        21: (46.666667, 111.464001, 1.570559, 0.786193),
        22: (46.666667, 111.474534, 4.71355, 1.257548),
        26: (53.846154, 111.632409, -0.375999, 0.238824),
        27: (46.666667, 111.185072, -0.637242, 0.424019),
    }
    rows = collect_rows(technical_indicators(ticks), "seq")
    for tick_number, expected in expected_by_tick.items():
        actual = [
            rows[tick_number - 1][column]
            for column in ("rsi", "bb_high", "macd", "macd_signal")
        ]
        assert actual == pytest.approx(expected, abs=1e-6)


def test_indicators_accept_custom_keys_value_column_and_window(spark):
    ticks = make_tick_series(spark, {"A": CLOSES}).toDF("seq", "pair", "ts", "bid")
    column_kwargs = {"value": "bid", "keys": ["pair"]}
    results = {
        "rsi": values(indicators.rsi(ticks, 2, **column_kwargs), "rsi"),
        "bb_high": values(
            indicators.bollinger_bands(ticks, 2, **column_kwargs), "bb_high"
        ),
        "bb_mid": values(
            indicators.rolling_stats(ticks, 2, **column_kwargs), "rolling_mean"
        ),
        "ema_long": values(indicators.ema(ticks, [4], **column_kwargs), "ema_4"),
        "macd_signal": values(
            indicators.macd(ticks, 2, 4, 2, **column_kwargs), "macd_signal"
        ),
    }
    for name, actual in results.items():
        assert actual == pytest.approx(EXPECTED_INDICATORS[name], abs=1e-6)


def test_empty_partition_keys_treat_all_symbols_as_one_series(spark):
    ticks = make_tick_series(spark, {"A": [100, 102, 101], "B": [10, 9, 12]})
    per_symbol_rsi = [None, None, None, 0, 66.666667, 75]
    combined_rsi = [None, 0, 50.549451, 33.454545, 50.13624, 40.350877]
    assert values(indicators.rsi(ticks), "rsi") == pytest.approx(
        per_symbol_rsi, abs=1e-6
    )
    assert values(indicators.rsi(ticks, keys=()), "rsi") == pytest.approx(
        combined_rsi, abs=1e-6
    )


@pytest.mark.parametrize(
    "windows", [Windows(), Windows(1, 1, 1, 2, 1), Windows(5, 70, 90, 3, 40)]
)
def test_series_split_into_blocks_matches_reference_implementation(
    spark, as_if_large, windows
):
    rng = random.Random(3)
    closes = [100 + rng.randrange(20) / 4 for _ in range(900)]
    expected = [
        {"seq": 2 * n, **row}
        for n, row in enumerate(by_hand.indicators(closes, windows))
    ]
    ticks = make_tick_series(spark, {"A": closes, "B": closes[::-1]}, step=0)
    actual = technical_indicators(ticks.union(ticks), windows).where("symbol = 'A'")
    assert_same_rows(actual.select(*expected[0]), expected)


def test_ema_propagates_spike_across_many_blocks(spark, as_if_large):
    closes = [1.0] * 30 + [1e60] + [1.0] * 1200
    actual = values(indicators.ema(make_tick_series(spark, {"A": closes})), "ema_26")
    assert actual[-1] > 1e15
    assert actual == pytest.approx(by_hand.ema(closes, 26), rel=1e-11)


def test_large_blocks_produce_same_ema_without_carried_state(spark, capsys):
    ticks = spark.range(400_000).selectExpr(
        "id AS seq",
        "timestamp_seconds(id) AS ts",
        "double(100 + hash(id) % 7) AS close",
    )
    blocks = split(ticks, keys=(), before=32)
    fast_path_df, carry_df = (
        scan(blocks, "close", {"ema": 2}, numbered=numbered).own_rows()
        for numbered in (False, True)
    )
    fast_path_df.explain()
    assert capsys.readouterr().out.count(" Exchange ") == 1
    joined_df = fast_path_df.join(
        carry_df.selectExpr("seq", "ema AS wanted", "tick_number"), "seq"
    )
    assert (
        joined_df.where("abs(ema - wanted) < 1e-12 AND tick_number = seq + 1").count()
        == 400_000
    )


def test_flat_rising_and_falling_series_give_exact_values(spark, as_if_large):
    closes = {
        "FLAT": [0.1] * 200,
        "UP": list(range(200)),
        "DOWN": list(range(0, -200, -1)),
    }
    rows = collect_rows(
        technical_indicators(make_tick_series(spark, closes)).where("seq >= 3")
    )

    def get_distinct_values(symbol, *columns):
        return {
            tuple(row[column] for column in columns)
            for row in rows
            if row["symbol"] == symbol
        }

    assert get_distinct_values("FLAT", "bb_low", "bb_high", "ema_long") == {
        (0.1, 0.1, 0.1)
    }
    assert get_distinct_values("FLAT", "rsi", "macd") == {(None, 0)}
    assert get_distinct_values("UP", "rsi") == {(None,)}
    assert get_distinct_values("DOWN", "rsi") == {(0,)}


@pytest.mark.parametrize("size", [0, -3, 2.5])
def test_rejects_invalid_window_sizes(size):
    with pytest.raises(ValueError, match="window size"):
        Windows(signal=size)
