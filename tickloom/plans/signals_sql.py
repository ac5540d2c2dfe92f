"""DuckDB reference queries for ``plans.signals``."""

from tickloom.plans.shared_sql import (
    CLOSES,
    POSITIVE_CLOSES,
    ZONE,
    ema_input,
    with_frames,
    with_indicators,
)

_SERIES_WINDOW = "PARTITION BY symbol ORDER BY ts, seq"
_BREAKOUT_SIDE = """CASE WHEN close > bb_high + 1e-9 * abs(close) THEN 'above'
    WHEN close < bb_low - 1e-9 * abs(close) THEN 'below' END"""

RSI_ZONE_EPISODES = f"""
SELECT arg_min(seq, tick_number) AS start_seq, symbol, zone, min(ts) AS start_ts, max(ts) AS end_ts,
    count(*) AS ticks, if(zone = 'overbought', max(rsi), min(rsi)) AS extreme_rsi
FROM (
    SELECT *, {ZONE} AS zone,
        tick_number - row_number() OVER (PARTITION BY symbol, zone ORDER BY tick_number) AS island
    FROM {with_frames(CLOSES)})
WHERE zone != 'neutral' GROUP BY symbol, zone, island"""


def _macd_crossovers_sql(relation: str) -> str:
    return f"""
SELECT seq, symbol, ts, close, if(macd_hist > 0, 'bullish', 'bearish') AS direction,
    macd, macd_signal
FROM {with_indicators(relation)} WHERE abs(macd_hist) > 1e-7 * abs(close)
QUALIFY direction != lag(direction) OVER ({_SERIES_WINDOW})"""


MACD_CROSSOVERS = _macd_crossovers_sql(CLOSES)

MACD_BACKTEST = f"""
SELECT symbol, count(*) AS trades, count(*) FILTER (gain > 0) AS wins,
    (product(1 + gain / 100) - 1) * 100 AS total_return_pct,
    avg(gain) AS mean_return_pct, min(gain) AS worst_return_pct, avg(held) AS mean_held_seconds
FROM (
    SELECT symbol, (0.999 * close / (lag(close) OVER series / 0.999) - 1) * 100 AS gain,
        (epoch_us(ts) - lag(epoch_us(ts)) OVER series) / 1e6 AS held
    FROM ({_macd_crossovers_sql(POSITIVE_CLOSES)}) WINDOW series AS ({_SERIES_WINDOW})
    QUALIFY direction = 'bearish' AND gain IS NOT NULL)
GROUP BY symbol"""

BOLLINGER_BREAKOUTS = f"""
SELECT seq, symbol, ts, close, {_BREAKOUT_SIDE} AS side, bb_mid, bb_high, bb_low FROM {with_frames(CLOSES)}
QUALIFY side != coalesce(lag(side) OVER ({_SERIES_WINDOW}), 'inside')"""

RSI_ZONE_OUTCOMES = f"""
WITH zoned AS (SELECT *, {ZONE} AS zone FROM {with_frames(POSITIVE_CLOSES)})
SELECT tick.symbol, tick.zone, horizon, count(*) AS cases,
    count(*) FILTER (later.close > tick.close) AS rises,
    count(*) FILTER (later.close < tick.close) AS falls,
    avg((later.close - tick.close) / tick.close * 100) AS mean_return_pct
FROM (SELECT *, unnest([1, 10, 100]) AS horizon FROM zoned WHERE zone IS NOT NULL) tick
JOIN zoned later ON later.symbol = tick.symbol AND later.tick_number = tick.tick_number + horizon
GROUP BY ALL"""

INDICATOR_WINDOW_SWEEP = f"""
SELECT symbol, n AS window_size, count(*) AS ticks,
    count(*) FILTER ({ZONE} = 'overbought') AS overbought,
    count(*) FILTER ({ZONE} = 'oversold') AS oversold,
    count(*) FILTER ({_BREAKOUT_SIDE} = 'above') AS above_band,
    count(*) FILTER ({_BREAKOUT_SIDE} = 'below') AS below_band,
    if(count(*) <= n, arg_max(close, tick_number),
        sum({ema_input("n")} * pow(1 - 2 / (n + 1), length - tick_number))) AS last_ema
FROM (
    SELECT symbol, n, close, tick_number, count(*) OVER (PARTITION BY symbol, n) AS length,
        sum(gain) OVER frame AS gains,
        100 * gains / (gains + nullif(sum(loss) OVER frame, 0)) AS rsi,
        avg(close) OVER frame + 2 * stddev_samp(close) OVER frame AS bb_high,
        avg(close) OVER frame - 2 * stddev_samp(close) OVER frame AS bb_low
    FROM (SELECT *, unnest([9, 14, 20, 50, 200]) AS n FROM {with_frames(CLOSES)})
    WINDOW frame AS (PARTITION BY symbol, n ORDER BY tick_number ROWS n PRECEDING))
GROUP BY symbol, n"""

INDICATOR_SCREENER = f"""
SELECT symbol, listing.symbol IS NOT NULL AS listed, display_name, ts, close, rsi, {ZONE} AS zone,
    bb_high, bb_low, macd, macd_hist,
    (max(epoch_us(ts)) OVER () - epoch_us(ts)) / 1e6 AS age_seconds
FROM (
    FROM {with_indicators(CLOSES)}
    QUALIFY tick_number = max(tick_number) OVER (PARTITION BY symbol))
FULL JOIN market_symbols listing USING (symbol)"""
