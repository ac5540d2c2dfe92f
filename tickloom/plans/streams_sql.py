"""DuckDB reference queries for ``plans.streams``, with each stream expressed as a batch query."""

from tickloom.plans.shared_sql import (
    AXIS_BOUNDS,
    CARD_TEXTS,
    CLOSES,
    DECODED_MESSAGES,
    ERROR_PCT,
    INDICATOR_COLUMNS,
    IS_LATE,
    HAS_SYMBOL_AND_TS,
    POSTED_PREDICTIONS,
    QUOTE_COLUMNS,
    FORMATTED_TIMESTAMP,
    RECORDS,
    TOPIC_TICKS,
    ZONE,
    day,
    truncate_timestamp,
    json_numbers,
    json_of_type,
    metrics,
    with_frames,
    with_indicators,
    with_prediction,
)

_ON_TIME_TICKS = f"(FROM {TOPIC_TICKS} WHERE NOT late)"
_QUOTES = f"""(
    SELECT *, {json_of_type("body", "OBJECT")} AS answer
    FROM ticker_responses WHERE status = 200 AND answer IS NOT NULL)"""

TICKER_PUBLISH_STREAM = f"""
SELECT request_id, 'crypto' AS msg_key, answer ->> 'symbol' AS symbol,
    answer ->> 'lastPrice' AS price, answer ->> 'openPrice' AS open, answer ->> 'highPrice' AS high,
    answer ->> 'lowPrice' AS low, answer ->> 'lastPrice' AS close, answer ->> 'volume' AS volume,
    epoch_us(fetched_at) / 1e6 AS timestamp
FROM {_QUOTES}"""

INDICATOR_STREAM = f"""
SELECT seq, symbol, ts, close AS price, open, high, low, close, volume,
    {FORMATTED_TIMESTAMP} AS timestamp, {INDICATOR_COLUMNS}, late
FROM {TOPIC_TICKS}
LEFT JOIN (SELECT seq, {INDICATOR_COLUMNS} FROM {with_indicators(_ON_TIME_TICKS)}) USING (seq)"""

STREAM_WARM_START = f"""
WITH streamed AS (
    SELECT seq, symbol, ts, close, late OR coalesce(ts < archived_until, false) AS late
    FROM {TOPIC_TICKS}
    LEFT JOIN (SELECT symbol, max(ts) AS archived_until FROM {CLOSES} GROUP BY ALL) USING (symbol)),
continued AS (
    SELECT seq, symbol, ts, close, false AS live FROM {CLOSES}
    UNION ALL SELECT seq, symbol, ts, close, true FROM streamed WHERE NOT late)
FROM streamed LEFT JOIN (
    SELECT seq, tick_number, {INDICATOR_COLUMNS}
    FROM {with_indicators("continued", "PARTITION BY symbol ORDER BY live, ts, seq")}
    WHERE live) USING (seq)"""

INDICATOR_LATE_REPAIR = f"""
SELECT seq, symbol, ts, close, late AS was_late, live_rsi, {INDICATOR_COLUMNS}
FROM {with_indicators(TOPIC_TICKS)}
LEFT JOIN (SELECT seq, rsi AS live_rsi FROM {with_frames(_ON_TIME_TICKS)}) USING (seq)"""

PREDICTION_STREAM = f"""
SELECT seq, symbol, ts, price, volume, open, high, low, close, {FORMATTED_TIMESTAMP} AS timestamp,
    predicted_price
FROM {with_prediction(f"(SELECT seq, symbol, ts, {QUOTE_COLUMNS} FROM {DECODED_MESSAGES})")}"""

FEED_TO_DASHBOARD = f"""
WITH polled AS (
    SELECT seq, symbol, ts, lastPrice AS price, lastPrice AS close, lowPrice AS low, volume,
        {IS_LATE} AS late
    FROM (
        SELECT request_id AS seq, answer ->> 'symbol' AS symbol, fetched_at AS ts,
            {json_numbers("answer", "lastPrice", "lowPrice", "volume")}
        FROM {_QUOTES})
    WHERE {HAS_SYMBOL_AND_TS} AND lastPrice IS NOT NULL)
SELECT symbol, count(*) AS ticks, {metrics()}, last(rsi ORDER BY ts, seq) AS rsi,
    last(bb_mid ORDER BY ts, seq) AS bb_mid, last(macd ORDER BY ts, seq) AS macd,
    avg({ERROR_PCT}) AS mean_error_pct
FROM polled
LEFT JOIN (SELECT seq, predicted_price FROM {with_prediction("polled")}) USING (seq)
LEFT JOIN (SELECT seq, rsi, bb_mid, macd FROM {with_indicators("(FROM polled WHERE NOT late)")})
    USING (seq)
GROUP BY symbol"""

STREAM_RSI_ALERTS = f"""
SELECT seq, symbol, ts, close, rsi, {ZONE} AS zone FROM {with_frames(_ON_TIME_TICKS)}
QUALIFY zone NOT IN ('neutral', coalesce(lag(zone) OVER (PARTITION BY symbol ORDER BY seq), ''))"""

STREAM_METRICS_REFRESH = f"""
SELECT symbol, count(*) AS ticks, max(ts) AS last_ts, {metrics()}
FROM {DECODED_MESSAGES} WHERE {HAS_SYMBOL_AND_TS} AND price IS NOT NULL GROUP BY symbol"""

STREAM_LATEST_QUOTE = f"""
SELECT symbol, seq, ts, {QUOTE_COLUMNS} FROM {TOPIC_TICKS}
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, seq DESC) = 1"""

STREAM_TICK_DEDUP = f"""
SELECT min(seq) AS seq, symbol, ts, {QUOTE_COLUMNS} FROM {TOPIC_TICKS} GROUP BY ALL"""

STREAM_MINUTE_CANDLES = f"""
SELECT symbol, {truncate_timestamp("'minute'")} AS minute_start, first(close ORDER BY ts, seq) AS open,
    max(close) AS high, min(close) AS low, last(close ORDER BY ts, seq) AS close, count(*) AS ticks
FROM {TOPIC_TICKS} WHERE lag_seconds <= 600 GROUP BY ALL"""

STREAM_FEED_SESSIONS = f"""
SELECT symbol, start_ts, max(ts) AS end_ts, count(*) AS ticks,
    first(close ORDER BY ts, seq) AS first_close, last(close ORDER BY ts, seq) AS last_close
FROM (
    SELECT *, max(if(continues, NULL, ts)) OVER (PARTITION BY symbol ORDER BY ts, seq) AS start_ts
    FROM (
        SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY symbol ORDER BY ts, seq)
            <= 60000000 AS continues
        FROM {TOPIC_TICKS} WHERE lag_seconds <= 600))
GROUP BY ALL"""

RESULTS_STORE_STREAM = f"""
SELECT {day()} AS day, symbol, count(*) - count(predicted_price) AS indicator_records,
    count(predicted_price) AS prediction_records, min(ts) AS first_ts, max(ts) AS last_ts,
    max(post_id) AS last_post_id
FROM {RECORDS} GROUP BY ALL"""

STREAM_ERROR_TREND = f"""
SELECT symbol,
    make_timestamptz(epoch_us({truncate_timestamp("'minute'")}) - back * 60000000) AS interval_start,
    count(*) AS predictions, avg(error_pct) AS mean_error_pct, max(error_pct) AS max_error_pct
FROM (SELECT *, unnest(range(5)) AS back FROM {POSTED_PREDICTIONS} WHERE price != 0) GROUP BY ALL"""

STREAM_RESULT_JOIN = f"""
WITH records AS {RECORDS}
SELECT i.post_id AS indicator_post_id, p.post_id AS prediction_post_id,
    i.symbol, i.ts, i.close, i.rsi, i.macd, p.predicted_price
FROM records i LEFT JOIN records p ON p.kind = 'prediction'
    AND p.symbol = i.symbol AND p.ts = i.ts AND p.close = i.close
    AND abs(epoch_us(p.posted_at) - epoch_us(i.posted_at)) <= 60000000
WHERE i.kind = 'indicator'"""

_CHART_RECORDS = f"""(
    SELECT post_id, symbol, ts, close, price, predicted_price
    FROM {RECORDS} WHERE close IS NOT NULL)"""

LIVE_DASHBOARD = f"""
SELECT post_id, symbol, ts, price, predicted_price, {ERROR_PCT} AS error_pct, rsi, {ZONE} AS zone,
    bb_high, bb_low, macd, macd_signal, macd_hist, cards.* EXCLUDE (symbol)
FROM {with_indicators(_CHART_RECORDS, "PARTITION BY symbol ORDER BY ts, post_id")}
LEFT JOIN (
    SELECT symbol, direction, axis_low, axis_high, {CARD_TEXTS}
    FROM (
        SELECT symbol, {metrics("ts, post_id")}, {AXIS_BOUNDS}
        FROM {RECORDS} WHERE price IS NOT NULL GROUP BY symbol)) cards USING (symbol)"""

SHARED_STORE_STREAM = f"""
SELECT job, seq, 2 * seq + (job = 'prediction')::INT AS post_id,
    if(predicted_price IS NULL, 'indicator', 'prediction') AS kind, symbol,
    {truncate_timestamp("'second'")} AS ts, {QUOTE_COLUMNS}, {INDICATOR_COLUMNS}, predicted_price
FROM (
    SELECT 'indicator' AS job, * FROM ({INDICATOR_STREAM})
    UNION ALL BY NAME SELECT 'prediction' AS job, * FROM ({PREDICTION_STREAM}))
WHERE {HAS_SYMBOL_AND_TS}"""
