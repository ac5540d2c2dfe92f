"""DuckDB reference queries for ``plans.results``."""

from tickloom.plans.shared_sql import (
    AXIS_BOUNDS,
    ERROR_PCT,
    INDICATOR_COLUMNS,
    MODELS,
    POSTED_PREDICTIONS,
    QUOTE_COLUMNS,
    RECORDS,
    ZONE,
    day,
)

RESULT_UNION = f"""
SELECT post_id, posted_at, kind, symbol, ts, {QUOTE_COLUMNS}, {INDICATOR_COLUMNS}, predicted_price
FROM {RECORDS}"""

ENRICHED_RESULTS = f"""
WITH records AS {RECORDS}
SELECT i.post_id, symbol, ts, close, i.rsi, i.bb_high, i.bb_low, i.macd,
    p.post_id AS prediction_post_id, p.predicted_price,
    (p.predicted_price >= i.bb_low)::INT + (p.predicted_price <= i.bb_high)::INT = 2
        AS prediction_in_bands
FROM (FROM records WHERE kind = 'indicator') i
LEFT JOIN (FROM records WHERE kind = 'prediction') p USING (symbol, ts, close)
QUALIFY row_number() OVER (PARTITION BY i.post_id ORDER BY p.post_id DESC) = 1"""

RESULTS_UPSERT = f"""
WITH winners AS (
    FROM {RECORDS} QUALIFY post_id = max(post_id) OVER (PARTITION BY symbol, ts, kind))
SELECT symbol, ts, price, volume, {INDICATOR_COLUMNS}, predicted_price, last_post_id
FROM (
    SELECT symbol, ts, price, volume, post_id AS last_post_id
    FROM winners QUALIFY post_id = max(post_id) OVER (PARTITION BY symbol, ts))
LEFT JOIN (SELECT symbol, ts, {INDICATOR_COLUMNS} FROM winners WHERE kind = 'indicator')
    USING (symbol, ts)
LEFT JOIN (SELECT symbol, ts, predicted_price FROM winners WHERE kind = 'prediction')
    USING (symbol, ts)"""

RESULT_RECONCILIATION = f"""
SELECT symbol, day, symbol IN (SELECT symbol FROM {MODELS}) AS has_model,
    with_indicator + with_prediction - with_either AS both_seconds,
    with_either - with_prediction AS indicator_only_seconds,
    with_either - with_indicator AS prediction_only_seconds, repeated_posts
FROM (
    SELECT symbol, {day()} AS day, count(DISTINCT ts) AS with_either,
        count(DISTINCT ts) FILTER (kind = 'indicator') AS with_indicator,
        count(DISTINCT ts) FILTER (kind = 'prediction') AS with_prediction,
        count(*) - count(DISTINCT body) AS repeated_posts
    FROM {RECORDS} GROUP BY ALL)"""

STORE_SYMBOL_VIEW = f"""
SELECT chosen_symbol, post_id,
    NOT bool_or(symbol = chosen_symbol) OVER (PARTITION BY chosen_symbol) AS fallback,
    symbol, ts, price, {ERROR_PCT} AS error_pct, {ZONE} AS zone
FROM (SELECT *, unnest(['BTCUSDT', 'ETHUSDT', 'NOSUCHUSDT']) AS chosen_symbol FROM {RECORDS})
QUALIFY fallback OR symbol = chosen_symbol"""

PREDICTION_ACCURACY_DAILY = f"""
SELECT symbol, {day()} AS day, count(*) AS predictions, avg(error_pct) AS mean_error_pct,
    max(error_pct) AS max_error_pct, sqrt(avg((predicted_price - price) ** 2)) AS rmse,
    count(*) FILTER (predicted_price > price) AS too_high, {AXIS_BOUNDS}
FROM {POSTED_PREDICTIONS} GROUP BY ALL"""

WORST_PREDICTIONS = f"""
SELECT symbol,
    row_number() OVER (PARTITION BY symbol ORDER BY round(error_pct, 9) DESC, post_id)::INT
        AS place,
    post_id, ts, price, predicted_price, error_pct
FROM (
    FROM {POSTED_PREDICTIONS} WHERE price > 0
    QUALIFY post_id = min(post_id) OVER (PARTITION BY symbol, ts, price, predicted_price))
QUALIFY place <= 10"""
