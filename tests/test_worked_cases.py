"""Tests comparing reports on small synthetic inputs with hand-calculated results."""

import json
import math

import pytest

from tests.support import at, frame, make_tick_series
from tickloom.learning.linear import fit_linear_forecasts
from tickloom.operators import predictions, quality, records, risk, signals
from tickloom.operators.indicators import Windows
from tickloom.operators.models import PriceModels
from tickloom.schemas import PRICE_MODELS, RESULT_POSTS, TICKER_RESPONSES, TICKS

# With a two-tick window, the RSI values for these closes are null, 0, 90, 90 and 0.
SWING_CLOSES = {"A": [10, 9, 18, 17, 8]}


def check(result_df, columns, *expected):
    actual = result_df.select(*columns.split()).orderBy(*columns.split()).collect()
    assert [tuple(row) for row in actual] == [
        pytest.approx(row, abs=1e-4) for row in expected
    ]


@pytest.fixture(scope="module")
def midpoint_model(spark):
    """Return a zero-weight model that predicts the midpoint of its input range."""
    return PriceModels(
        frame(spark, [("A", 1, *[[0.0] * 4] * 3, [0.0], 0.5)], PRICE_MODELS)
    )


@pytest.fixture(scope="module")
def posts(spark):
    def make_body(second, **fields):
        tick = {"symbol": "A", "timestamp": f"2024-03-01 00:00:0{second}", "close": 5}
        return json.dumps(tick | fields)

    bodies = [
        make_body(0, bb_low=4, bb_high=6),
        *(make_body(0, predicted_price=price) for price in (9, 6)),
    ]
    bodies += [make_body(1), make_body(1), make_body(2, predicted_price=1), "broken"]
    return frame(
        spark, [(n, at(n), body) for n, body in enumerate(bodies)], RESULT_POSTS
    )


def test_macd_crossovers(spark):
    # The slow EMA is 10, 10, 10, 12, 10, 9, 14.5 and 9.75; the fast EMA equals the close.
    ticks = make_tick_series(spark, {"A": [10, 10, 10, 14, 8, 8, 20, 5]})
    result_df = signals.macd_crossovers(ticks, Windows(short=1, long=3, signal=1))
    expected = (
        (4, "bearish", -2, 0),
        (5, "bullish", -1, -1.5),
        (7, "bearish", -4.75, 0.375),
    )
    check(result_df, "seq direction macd macd_signal", *expected)


def test_trade_returns_compound_net_of_fees(spark):
    # With a 10% fee on entry and exit, capital is multiplied by 1.62 and then by 0.81.
    crossovers = make_tick_series(spark, {"A": [100, 200, 100, 100, 50]}).selectExpr(
        "*", "if(seq % 2 = 0, 'bullish', 'bearish') AS direction"
    )
    columns = "trades wins total_return_pct mean_return_pct worst_return_pct"
    check(
        signals.crossover_trades(crossovers, fee_pct=10),
        columns,
        (2, 1, 31.22, 21.5, -19),
    )


def test_rsi_zone_episodes(spark):
    result_df = signals.rsi_zone_episodes(
        make_tick_series(spark, SWING_CLOSES), window=1
    )
    expected = (1, "oversold", 1, 0), (2, "overbought", 2, 90), (4, "oversold", 1, 0)
    check(result_df, "start_seq zone ticks extreme_rsi", *expected)


def test_rsi_zone_outcomes(spark):
    result_df = signals.rsi_zone_outcomes(
        make_tick_series(spark, SWING_CLOSES), horizons=[1], window=1
    )
    expected = ("overbought", 2, 0, 2, -50 / 18 - 450 / 17), ("oversold", 1, 1, 0, 100)
    check(result_df, "zone cases rises falls mean_return_pct", *expected)


def test_consecutive_ticks_above_upper_band_count_as_one_breakout(spark):
    result_df = signals.bollinger_breakouts(
        make_tick_series(spark, {"A": [10] * 9 + [20, 100]})
    )
    check(
        result_df, "seq side bb_mid bb_high", (9, "above", 11, 11 + 2 * math.sqrt(10))
    )


def test_window_sweep(spark):
    # With a four-tick window, the RSI is null, 0, 90, 82 and 45; the EMA ends with 18, 17.5, 12.75.
    result_df = signals.window_sweep(
        make_tick_series(spark, SWING_CLOSES), sizes=[1, 3]
    )
    check(
        result_df,
        "window_size overbought oversold last_ema",
        (1, 2, 2, 8),
        (3, 2, 1, 12.75),
    )


def test_screener(spark):
    symbols_df = frame(
        spark, [("A", "a"), ("C", "c")], "symbol string, display_name string"
    )
    result_df = signals.screener(
        make_tick_series(spark, {"A": [10, 9, 12], "B": [5]}), symbols_df
    )
    expected = ("A", True, 75, 0), ("B", False, None, 2), ("C", True, None, None)
    check(result_df, "symbol listed rsi age_seconds", *expected)


def test_fetch_health(spark):
    responses = [(500, "{}"), (200, "{}"), (None, None), (200, "<html>"), (200, "{}")]
    rows = [(n, "A", *response, at(n)) for n, response in enumerate(responses)]
    columns = "good refused unanswered unreadable failure_pct longest_failure_run"
    check(
        quality.fetch_health(frame(spark, rows, TICKER_RESPONSES)),
        columns,
        (2, 1, 1, 1, 60, 2),
    )


def test_topic_audit(spark):
    ticks = [
        {"symbol": "A", "close": 1, "timestamp": at(n).timestamp()}
        for n in (5, 5, 2, 8)
    ]
    rows = [(n, json.dumps(tick).encode(), at(10)) for n, tick in enumerate(ticks)]
    messages = frame(
        spark, rows, "msg_offset bigint, msg_value binary, msg_time timestamp"
    )
    columns = "messages late resent mean_lag_seconds max_lag_seconds"
    check(quality.topic_audit(messages), columns, (4, 1, 1, 5, 8))


def test_archive_quality(spark):
    valid = (1, "A", at(0), 5, 5, 6, 4, 5, 9)
    invalid = (2, "A", at(1), 5, math.nan, 6, 4, 0, 9)
    result_df = quality.archive_quality(
        frame(spark, [valid, valid, valid, invalid], TICKS)
    )
    columns = (
        "ticks copies incomplete not_positive price_unlike_close outside_day_range"
    )
    check(result_df, columns, (2, 2, 1, 1, 1, 1))


def test_spike_requires_single_outlier_between_nearby_ticks(spark):
    closes = {"A": [100, 0, 101], "STEP": [100, 150, 150], "HELD": [100, 150, 150, 100]}
    spikes = quality.price_spikes(make_tick_series(spark, closes, step=60))
    check(spikes, "symbol jump_pct direction", ("A", 100, "down"))
    assert quality.price_spikes(make_tick_series(spark, closes, step=61)).isEmpty()


def test_daily_volatility(spark):
    # The one-minute closes are 100, 200 and 100; the price peaks at 400 during the second minute.
    result_df = risk.daily_volatility(
        make_tick_series(spark, {"A": [90, 100, 400, 200, 100]}, step=30)
    )
    expected_volatility = 100 * math.log(2) * math.sqrt(2)
    check(
        result_df,
        "minutes volatility_pct max_drawdown_pct",
        (2, expected_volatility, 75),
    )


def test_reconciliation(posts, midpoint_model):
    records_df = records.read_posts(posts).where(records.IS_RECORD)
    columns = "has_model both_seconds indicator_only_seconds prediction_only_seconds repeated_posts"
    for df in (records_df, records_df.drop("body")):
        check(records.reconcile(df, midpoint_model.table), columns, (True, 1, 1, 1, 1))


def test_enriched_results(posts):
    result_df = records.enriched_results(records.result_records(posts))
    expected = (0, 6, True), (3, None, None), (4, None, None)
    check(result_df, "post_id predicted_price prediction_in_bands", *expected)


def test_linear_forecast_fits_alternating_closes(spark):
    # Each return is the negative of its lag-1 value and equal to its lag-2 value, so ridge
    # regularization splits the weight evenly between the two lags.
    result_df = fit_linear_forecasts(
        make_tick_series(spark, {"A": [100, 200] * 26 + [100]})
    )
    columns = "train_rows weight_1 weight_2 test_rmse naive_rmse"
    check(result_df, columns, (40, -0.5, 0.5, 0, 100 * math.log(2)))


def test_forecast_skill(spark, midpoint_model):
    # With a low of 0 the model predicts half the close: 10 and 5 for next closes of 10 and 10.
    ticks = make_tick_series(spark, {"A": [20, 10, 10]}).selectExpr(
        "*", "0D AS low", "close AS price"
    )
    result_df = predictions.forecast_skill(ticks, midpoint_model)
    check(result_df, "cases model_error_pct naive_error_pct model_wins", (2, 25, 50, 1))


def test_multi_step_forecast(spark, midpoint_model):
    result_df = predictions.multi_step_forecast(
        make_tick_series(spark, {"A": [0, 8, 4]}), midpoint_model, 3
    )
    check(result_df, "step predicted_close", (1, 4), (2, 6), (3, 5))
