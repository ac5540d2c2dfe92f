"""DuckDB reference queries for ``plans.predictions``."""

from tickloom.plans.shared_sql import (
    CLOSES,
    ERROR_PCT,
    FINITE_TICKS,
    INDICATOR_COLUMNS,
    MODELS,
    POSITIVE_CLOSES,
    ZONE,
    day,
    truncate_timestamp,
    with_frames,
    with_indicators,
    with_prediction,
)


def _with_lag_lead(source: str) -> str:
    return f"""(
    SELECT *, lag(close, 2) OVER series AS older, lag(close) OVER series AS old,
        lead(close) OVER series AS next_close
    FROM {source} WINDOW series AS (PARTITION BY symbol ORDER BY ts, seq))"""


def _with_recursive_forecast(source: str, steps: int) -> str:
    inputs = ("older", "old", "close")
    for step in range(1, steps + 1):
        source = with_prediction(source, inputs, f"step_{step}")
        inputs = (*inputs[1:], f"step_{step}")
    return source


PREDICTION_BACKFILL = f"""
SELECT seq, symbol, ts, low, close, price, predicted_price, {ERROR_PCT} AS error_pct
FROM {with_prediction(FINITE_TICKS)}"""

ENRICHED_TICKS = f"""
SELECT seq, symbol, ts, price, close, {INDICATOR_COLUMNS}, predicted_price, error_pct
FROM {with_indicators(CLOSES)}
LEFT JOIN (SELECT seq, predicted_price, error_pct FROM ({PREDICTION_BACKFILL})) USING (seq)"""

MODEL_COVERAGE = f"""
SELECT symbol, units IS NOT NULL AS has_model, count(seq) AS ticks,
    count(low + close + price) FILTER (units IS NOT NULL) AS scored,
    count(seq) FILTER (units IS NOT NULL AND low + close + price IS NULL) AS unscored,
    count(seq) FILTER (units IS NULL) AS dropped,
    count(seq) FILTER (units IS NOT NULL AND low = close AND low = price) AS flat
FROM {FINITE_TICKS} FULL JOIN {MODELS} USING (symbol) WHERE symbol IS NOT NULL GROUP BY ALL"""

SEQUENCE_LENGTH_SWEEP = "\nUNION ALL".join(
    f"""
SELECT symbol, {length} AS sequence_length, count(*) AS scored,
    avg({ERROR_PCT}) AS mean_error_pct, max({ERROR_PCT}) AS max_error_pct
FROM {with_prediction(FINITE_TICKS, ("open", "high", "low", "close", "price")[-length:])}
WHERE price > 0 AND predicted_price IS NOT NULL GROUP BY symbol"""
    for length in range(1, 6)
)

ERROR_BY_RSI_ZONE = f"""
SELECT symbol, coalesce({ZONE}, 'none') AS zone, count(*) AS ticks,
    avg(error_pct) AS mean_error_pct, max(error_pct) AS max_error_pct
FROM {with_frames(CLOSES)} JOIN ({PREDICTION_BACKFILL}) USING (seq, symbol)
WHERE error_pct IS NOT NULL GROUP BY ALL"""

FORECAST_SKILL = f"""
SELECT symbol, {day()} AS day, count(*) AS cases, avg(model) AS model_error_pct,
    avg(naive) AS naive_error_pct, count(*) FILTER (model < naive - 1e-9) AS model_wins
FROM (
    SELECT *, abs(next_close - predicted_price) / next_close * 100 AS model,
        abs(next_close - close) / next_close * 100 AS naive
    FROM {with_prediction(_with_lag_lead(POSITIVE_CLOSES))})
WHERE model IS NOT NULL GROUP BY ALL"""

NEXT_TICK_FORECAST = f"""
SELECT seq, symbol, ts, close, step_1 AS predicted_close, next_close,
    abs(next_close - step_1) / nullif(next_close, 0) * 100 AS error_pct
FROM {_with_recursive_forecast(_with_lag_lead(CLOSES), 1)} WHERE older IS NOT NULL"""

_LAST_TICK_PER_MINUTE = f"""(
    FROM {_with_lag_lead(CLOSES)} QUALIFY older IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY symbol, {truncate_timestamp("'minute'")} ORDER BY ts DESC, seq DESC))"""

MULTI_STEP_FORECAST = f"""
SELECT seq, unnest([1, 2, 3, 4, 5]) AS step, symbol, ts,
    unnest([step_1, step_2, step_3, step_4, step_5]) AS predicted_close
FROM {_with_recursive_forecast(_LAST_TICK_PER_MINUTE, 5)}"""
