"""Edge-case tests for window frames, joins and rankings over the tick archive."""

from datetime import datetime, timezone

import pytest

from tests.support import at, frame, collect_rows
from tickloom.operators.candles import price_candles
from tickloom.operators.market import (
    downsample,
    relative_prices,
    top_movers,
    trailing_metrics,
)
from tickloom.operators.quality import feed_gaps
from tickloom.schemas import MARKET_SYMBOLS


def ticks(spark, value_column, *entries):
    rows = [
        (seq, symbol, ts, float(value))
        for seq, (symbol, ts, value) in enumerate(entries)
    ]
    return frame(
        spark, rows, f"seq bigint, symbol string, ts timestamp, {value_column} double"
    )


def test_trailing_hour_has_microsecond_precision_and_ends_at_current_tick(spark):
    quotes = [(0, 8), (3600, 2), (3600, 6), (3600.000001, 4), (20_000, 0)]
    prices = ticks(
        spark, "price", *(("A", at(seconds), price) for seconds, price in quotes)
    )
    metric_columns = ("ticks", "lowest_price", "highest_price", "price_change_pct")
    assert trailing_metrics(prices).orderBy("seq").select(
        *metric_columns
    ).collect() == [
        (1, 8, 8, 0),
        (2, 2, 8, -75),
        (3, 2, 8, -25),
        (3, 2, 6, 100),
        (1, 0, 0, None),
    ]


def test_relative_prices_use_as_of_base_quote_regardless_of_arrival_order(spark):
    quotes = [("A", at(seconds), 8) for seconds in (0.999999, 1, 900_000)]
    closes = ticks(spark, "close", *quotes, ("BASE", at(1), 2), ("BASE", at(1), 4))
    rows = collect_rows(relative_prices(closes, "BASE"), "seq")
    assert [row["relative_price"] for row in rows] == [None, 2, 2]


def test_feed_gaps_excludes_interval_of_exactly_one_minute(spark):
    closes = ticks(
        spark, "close", ("A", at(0), 1), ("A", at(60), 2), ("A", at(120.000001), 3)
    )
    gaps = feed_gaps(closes.union(closes)).select(
        "gap_seconds", "close_before", "close_after"
    )
    assert gaps.collect() == [(60.000001, 2, 3)]


def test_downsample_handles_range_spanning_thousands_of_years(spark):
    entries = [
        ("A", datetime(year, 1, 1, tzinfo=timezone.utc), 1)
        for year in (1970, 5990, 9999)
    ]
    rows = collect_rows(downsample(ticks(spark, "price", *entries)), "seq")
    assert [row["bucket"] for row in rows] == [0, 250, 499]


def test_top_movers_breaks_ties_in_code_point_order(spark):
    moves = {
        "\U0001d505": (0.1, 0.3),
        "￥": (1, 3),
        "a": (7, 21),
        "B": (0, 1),
        "C": (5, 5),
    }
    entries = [
        (symbol, at(n), prices[n]) for symbol, prices in moves.items() for n in (0, 1)
    ]
    ranked = top_movers(
        ticks(spark, "price", *entries), frame(spark, zip(moves), MARKET_SYMBOLS)
    )
    assert [row["symbol"] for row in collect_rows(ranked, "place")] == [
        "a",
        "￥",
        "\U0001d505",
    ]


def test_candle_interval_must_be_whole_minutes(spark):
    with pytest.raises(ValueError, match="whole number of minutes"):
        price_candles(ticks(spark, "close"), {"odd": 90})
