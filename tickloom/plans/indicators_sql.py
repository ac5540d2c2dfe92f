"""DuckDB reference queries for ``plans.indicators``."""

from tickloom.plans.shared_sql import (
    CLOSES,
    INDICATOR_COLUMNS,
    day,
    truncate_timestamp,
    with_frames,
    with_indicators,
)

PRICE_MOVES = f"""
SELECT seq, symbol, ts, close, tick_number, price_change, gain, loss FROM {with_frames(CLOSES)}"""

ROLLING_STATS = f"""
SELECT seq, symbol, ts, volume, count(volume) OVER frame AS value_count,
    avg(volume) OVER frame AS rolling_mean, stddev_samp(volume) OVER frame AS rolling_stddev
FROM {CLOSES} WINDOW frame AS (PARTITION BY symbol ORDER BY ts, seq ROWS 200 PRECEDING)"""

RSI = f"SELECT seq, symbol, ts, close, avg_gain, avg_loss, rs, rsi FROM {with_frames(CLOSES)}"

BOLLINGER_BANDS = f"""
SELECT seq, symbol, ts, close, stddev, bb_mid, bb_high, bb_low FROM {with_frames(CLOSES)}"""

EMA = f"""
SELECT seq, symbol, ts, close, ema_short AS ema_12, ema_long AS ema_26
FROM {with_indicators(CLOSES)}"""

MACD = f"""
SELECT seq, symbol, ts, close, ema_short, ema_long, macd, macd_signal, macd_hist
FROM {with_indicators(CLOSES)}"""

TECHNICAL_INDICATORS = f"""
SELECT seq, symbol, ts, close, {INDICATOR_COLUMNS} FROM {with_indicators(CLOSES)}"""

INDICATORS_SINGLE_SERIES = f"""
SELECT seq, symbol, ts, close, {INDICATOR_COLUMNS}
FROM {with_indicators(CLOSES, "ORDER BY ts, seq")}"""

_MINUTE_CLOSES = f"""(
    SELECT symbol, {truncate_timestamp("'minute'")} AS minute_start, last(close ORDER BY ts, seq) AS close
    FROM {CLOSES} GROUP BY ALL)"""

MINUTE_INDICATORS = f"""
SELECT symbol, minute_start, close, {INDICATOR_COLUMNS}
FROM {with_indicators(_MINUTE_CLOSES, "PARTITION BY symbol ORDER BY minute_start")}"""

INDICATOR_BACKFILL = f"""
SELECT seq, symbol, ts, close AS price, open, high, low, close, volume, {INDICATOR_COLUMNS}
FROM {with_indicators(CLOSES)}"""

INDICATOR_DAILY_INCREMENT = f"""
SELECT seq, symbol, ts, close, tick_number, {INDICATOR_COLUMNS}
FROM {with_indicators(CLOSES)} QUALIFY {day()} = max({day()}) OVER ()"""
