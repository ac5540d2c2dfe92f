"""DuckDB reference queries for the parts of ``plans.learning`` that SQL can reproduce exactly."""

from tickloom.plans.shared_sql import (
    CLOSES,
    POSITIVE_CLOSES,
    truncate_timestamp,
    with_frames,
)

LINEAR_FORECAST_FIT = f"""
WITH moves AS (
    SELECT symbol, ts, seq, 100 * ln(close / lag(close) OVER series) AS y,
        100 * ln(lag(close) OVER series / lag(close, 2) OVER series) AS r1,
        100 * ln(lag(close, 2) OVER series / lag(close, 3) OVER series) AS r2
    FROM {POSITIVE_CLOSES} WINDOW series AS (PARTITION BY symbol ORDER BY ts, seq)),
examples AS (
    SELECT *, count(*) OVER (PARTITION BY symbol) AS n,
        row_number() OVER (PARTITION BY symbol ORDER BY ts, seq) <= 4 * n // 5 AS training
    FROM moves WHERE r2 IS NOT NULL QUALIFY n >= 50),
fits AS (
    SELECT symbol, count(*) AS train_rows,
        regr_sxx(y, r1) + 0.001 AS a, regr_sxy(r1, r2) AS b, regr_sxx(y, r2) + 0.001 AS d,
        (regr_sxy(y, r2) - b / a * regr_sxy(y, r1)) / (d - b / a * b) AS weight_2,
        (regr_sxy(y, r1) - b * weight_2) / a AS weight_1,
        avg(y) - weight_1 * avg(r1) - weight_2 * avg(r2) AS intercept
    FROM examples WHERE training GROUP BY symbol)
SELECT symbol, train_rows, count(*) AS test_rows, intercept, weight_1, weight_2,
    sqrt(avg((y - intercept - weight_1 * r1 - weight_2 * r2) ** 2)) AS test_rmse,
    sqrt(avg(y ** 2)) AS naive_rmse
FROM examples JOIN fits USING (symbol) WHERE NOT training GROUP BY ALL"""

_EXAMPLE_COUNT = "count(*) OVER (PARTITION BY symbol)"
_IS_HELD_OUT = f"row_number() OVER (PARTITION BY symbol ORDER BY ts, seq) > 4 * {_EXAMPLE_COUNT} // 5"

HELD_OUT_CLOSES = f"""
SELECT seq, symbol, close, list_max(recent) - list_min(recent) AS span, next_close
FROM (
    SELECT *, list(close) OVER (series ROWS 2 PRECEDING) AS recent,
        lead(close) OVER series AS next_close
    FROM {CLOSES} WINDOW series AS (PARTITION BY symbol ORDER BY ts, seq))
WHERE len(recent) = 3 AND span > 0 AND next_close IS NOT NULL
QUALIFY {_EXAMPLE_COUNT} >= 200 AND {_IS_HELD_OUT}"""

HELD_OUT_MOVES = f"""
SELECT seq, symbol, ts, next_close > close AS went_up
FROM (
    SELECT *, lead(close) OVER (PARTITION BY symbol ORDER BY ts, seq) AS next_close
    FROM {with_frames(CLOSES)})
WHERE rsi IS NOT NULL AND next_close != close QUALIFY {_IS_HELD_OUT}"""

TRADING_HOURS = f"""
SELECT symbol, hour_start, (closes[-1] - closes[1]) / closes[1] * 100 AS change_pct,
    (list_max(closes) - list_min(closes)) / closes[1] * 100 AS range_pct,
    list_avg(list_transform(closes[2:], lambda later, k: (later = closes[k])::INT)) AS flat_share
FROM (
    SELECT symbol, {truncate_timestamp("'hour'")} AS hour_start, list(close ORDER BY ts, seq) AS closes
    FROM {POSITIVE_CLOSES} GROUP BY ALL HAVING count(*) >= 10)"""
