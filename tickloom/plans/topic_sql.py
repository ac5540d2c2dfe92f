"""DuckDB reference queries for ``plans.topic``."""

from tickloom.plans.shared_sql import (
    CLOSES,
    DECODED_MESSAGES,
    QUOTE_COLUMNS,
    FORMATTED_TIMESTAMP,
    TOPIC_TICKS,
    day,
    json_of_type,
)

FETCH_HEALTH = f"""
SELECT symbol, day, count(*) AS requests, count(*) FILTER (fine) AS good,
    count(*) FILTER (status != 200) AS refused, count(*) FILTER (status IS NULL) AS unanswered,
    count(*) FILTER (status = 200 AND NOT fine) AS unreadable,
    100 * (requests - good) / requests AS failure_pct, max(since_good) AS longest_failure_run
FROM (
    SELECT *, place - max(if(fine, place, 0)) OVER (PARTITION BY symbol, day ORDER BY place)
        AS since_good
    FROM (
        SELECT *, {day("fetched_at")} AS day,
            coalesce(status = 200, false) AND {json_of_type("body", "OBJECT")} IS NOT NULL AS fine,
            row_number() OVER (PARTITION BY symbol, day ORDER BY fetched_at, request_id) AS place
        FROM ticker_responses))
GROUP BY symbol, day"""

TICK_DECODE = f"""
SELECT seq, symbol, ts, {QUOTE_COLUMNS}, {FORMATTED_TIMESTAMP} AS timestamp_readable FROM {DECODED_MESSAGES}"""

TICK_QUARANTINE = f"""
SELECT msg_offset, msg_time,
    CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
        WHEN tick IS NULL THEN 'not_an_object' WHEN symbol IS NULL THEN 'no_symbol'
        WHEN ts IS NULL THEN 'bad_timestamp' WHEN close IS NULL THEN 'bad_close' END AS reason,
    coalesce(octet_length(msg_value), 0) AS value_bytes
FROM {DECODED_MESSAGES} WHERE reason IS NOT NULL"""

TOPIC_AUDIT = f"""
SELECT symbol, count(*) AS messages, count(*) FILTER (late) AS late,
    count(*) - count(DISTINCT (ts, {QUOTE_COLUMNS})) AS resent,
    avg(lag_seconds) AS mean_lag_seconds, max(lag_seconds) AS max_lag_seconds
FROM {TOPIC_TICKS} GROUP BY symbol"""

TICK_ARCHIVE_MERGE = f"""
SELECT symbol, ts, seq, {QUOTE_COLUMNS},
    CASE WHEN NOT sent THEN 'kept' WHEN bool_and(sent) OVER instant THEN 'inserted'
        ELSE 'updated' END AS action
FROM (
    SELECT *, false AS sent FROM {CLOSES}
    UNION ALL BY NAME SELECT *, true AS sent FROM {TOPIC_TICKS})
WINDOW instant AS (PARTITION BY symbol, ts)
QUALIFY row_number() OVER (instant ORDER BY sent DESC, seq DESC) = 1"""
