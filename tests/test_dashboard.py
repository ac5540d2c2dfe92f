"""Tests for dashboard metric cards and charts."""

import math
import random

from tests.support import frame, collect_rows
from tickloom.functions.cards import CARDS, format_fixed_point, metric_cards
from tickloom.functions.market import rsi_zone
from tickloom.operators import dashboard
from tickloom.plans.dashboard import results_scan
from tickloom.schemas import build_columns_ddl


def test_cards_round_exact_value_half_to_even(spark):
    rows = [(-0.001, 0.125, 2.675, 812.5), (1.5, 1204.3, None, 1e23)]
    metrics = frame(
        spark,
        rows,
        build_columns_ddl((column for column, *_ in CARDS.values()), "double"),
    )
    assert metrics.select(*metric_cards().values()).collect() == [
        (
            "Change: -0.00%",
            "Lowest Price: $0.12",
            "Highest Price: $2.67",
            "Volume: $812",
        ),
        (
            "Change: 1.50%",
            "Lowest Price: $1204.30",
            None,
            "Volume: $99999999999999991611392",
        ),
    ]


def test_format_fixed_point_matches_python_across_magnitudes(spark):
    rng = random.Random(0)
    values = [n / 1000 for n in range(-3000, 3000, 5)] + [
        -0.0,
        5e-324,
        math.inf,
        -math.inf,
    ]
    values += [
        2.0**53 - 1,
        2.0**53,
        1e15 + 0.125,
        2.0**52 - 0.5,
        1.7976931348623157e308,
    ]
    values += [
        rng.uniform(-1, 1) * 10.0**power for power in [*range(-5, 25)] * 20 + [99, 308]
    ]
    formatted_columns = [format_fixed_point("x", decimals) for decimals in (0, 2)]
    actual = frame(spark, zip(values), "x double").select(*formatted_columns).collect()
    assert actual == [(f"{value:.0f}", f"{value:.2f}") for value in values]


def test_rsi_zone_rounds_to_six_decimals(spark):
    expected_zones = {
        29.9999994: "oversold",
        29.9999995: "neutral",
        70.00000000001: "neutral",
        70.0000005: "overbought",
        None: None,
    }
    rsi_df = frame(spark, zip(expected_zones), "rsi double")
    assert dict(rsi_df.select("rsi", rsi_zone("rsi")).collect()) == expected_zones


def test_each_chart_can_be_built_independently(spark, odd_folder):
    results = results_scan(spark, odd_folder)
    columns_by_chart = {
        dashboard.price_chart: ["price", "predicted_price"],
        dashboard.rsi_chart: ["rsi", "overbought", "oversold"],
        dashboard.macd_chart: ["close", "macd", "macd_signal", "macd_hist"],
        dashboard.error_chart: ["error_pct"],
        dashboard.bands_chart: ["price", "bb_high", "bb_low"],
    }
    for chart, columns in columns_by_chart.items():
        assert chart(results).columns == [
            "refresh_id",
            "position",
            "symbol",
            "ts",
            *columns,
        ]
    thresholds = (
        dashboard.rsi_chart(results).select("overbought", "oversold").distinct()
    )
    assert collect_rows(thresholds) == [{"overbought": 70, "oversold": 30}]
