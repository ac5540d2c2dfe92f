"""Pure-Python reference indicators and price model for validating the Spark operators."""

import math
import statistics

from tickloom.operators.indicators import Windows


def ema(values: list[float], window: int) -> list[float]:
    """Return the exponential moving average at each position."""
    averages = values[:window]
    for value in values[window:]:
        averages.append(averages[-1] + 2 / (window + 1) * (value - averages[-1]))
    return averages


def indicators(closes: list[float], windows: Windows) -> list[dict]:
    """Return RSI, Bollinger Bands and MACD for each closing price in a series."""
    deltas = [0.0] + [curr - prev for prev, curr in zip(closes, closes[1:])]
    macd = [
        a - b for a, b in zip(ema(closes, windows.short), ema(closes, windows.long))
    ]
    rows = []
    for i in range(len(closes)):
        recent_deltas = deltas[: i + 1][-windows.rsi - 1 :]
        recent_closes = closes[: i + 1][-windows.bollinger - 1 :]
        gains = sum(delta for delta in recent_deltas if delta > 0)
        losses = -sum(delta for delta in recent_deltas if delta < 0)
        middle_band = statistics.mean(recent_closes)
        signal = statistics.mean(macd[: i + 1][-windows.signal - 1 :])
        rows.append(
            {
                "close": closes[i],
                "rsi": 100 * gains / (gains + losses) if losses else None,
                "bb_high": (
                    middle_band + 2 * statistics.stdev(recent_closes) if i else None
                ),
                "bb_low": (
                    middle_band - 2 * statistics.stdev(recent_closes) if i else None
                ),
                "bb_mid": middle_band,
                "macd": macd[i],
                "macd_signal": signal,
                "macd_hist": macd[i] - signal,
            }
        )
    return rows


def predict(model: dict, prices: list[float]) -> float:
    """Return a saved LSTM model's prediction for one sequence of prices."""
    units, min_price = model["units"], min(prices)
    scale = max(prices) - min_price or 1.0
    hidden, cell = [0.0] * units, [0.0] * units
    for price in prices:
        gate_inputs = [
            (price - min_price) / scale * model["kernel"][j]
            + sum(
                h * model["recurrent_kernel"][4 * units * k + j]
                for k, h in enumerate(hidden)
            )
            + model["bias"][j]
            for j in range(4 * units)
        ]
        for k in range(units):
            in_gate, forget_gate, _, out_gate = (
                1 / (1 + math.exp(-z)) for z in gate_inputs[k::units]
            )
            cell[k] = forget_gate * cell[k] + in_gate * math.tanh(
                gate_inputs[2 * units + k]
            )
            hidden[k] = out_gate * math.tanh(cell[k])
    return (
        math.sumprod(hidden, model["dense_kernel"]) + model["dense_bias"]
    ) * scale + min_price
