"""DuckDB reference queries for ``plans.market``."""

from tickloom.plans.shared_sql import (
    CLOSES,
    FINITE_TICKS,
    POSITIVE_CLOSES,
    PRICES,
    day,
    truncate_timestamp,
    metrics,
)

SUMMARY_METRICS = f"""
SELECT symbol, count(*) AS ticks, min(ts) AS first_ts, max(ts) AS last_ts, {metrics()}
FROM {PRICES} GROUP BY symbol"""

TRAILING_HOUR_METRICS = f"""
SELECT * EXCLUDE (opening), (price - opening) / nullif(opening, 0) * 100 AS price_change_pct
FROM (
    SELECT tick.seq, tick.symbol, tick.ts, tick.price, count(*) AS ticks,
        min(past.price) AS lowest_price, max(past.price) AS highest_price,
        arg_min(past.price, (past.ts, past.seq)) AS opening
    FROM {PRICES} tick JOIN {PRICES} past ON past.symbol = tick.symbol
        AND epoch_us(past.ts) >= epoch_us(tick.ts) - 3600000000
        AND (past.ts, past.seq) <= (tick.ts, tick.seq)
    GROUP BY ALL)"""

PRICE_CANDLES = f"""
SELECT symbol, period, {truncate_timestamp("period")} AS period_start, first(close ORDER BY ts, seq) AS open,
    max(close) AS high, min(close) AS low, last(close ORDER BY ts, seq) AS close,
    last(volume ORDER BY ts, seq) FILTER (volume IS NOT NULL) AS volume, count(*) AS ticks
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS period FROM {CLOSES}) GROUP BY ALL"""

CHART_DOWNSAMPLE = f"""
SELECT seq, symbol, ts, bucket, price
FROM (
    SELECT *, epoch_us(ts)::HUGEINT AS micros, ((micros - min(micros) OVER series) * 500
        // (max(micros) OVER series - min(micros) OVER series + 1))::INT AS bucket
    FROM {PRICES} WINDOW series AS (PARTITION BY symbol))
WINDOW slice AS (PARTITION BY symbol, bucket)
QUALIFY 1 IN (
    row_number() OVER (slice ORDER BY ts, seq),
    row_number() OVER (slice ORDER BY ts DESC, seq DESC),
    row_number() OVER (slice ORDER BY price, ts, seq),
    row_number() OVER (slice ORDER BY price DESC, ts, seq))"""

DAILY_TOP_MOVERS = f"""
SELECT day, if(price_change_pct > 0, 'gainer', 'loser') AS side,
    row_number() OVER (
        PARTITION BY day, side ORDER BY round(abs(price_change_pct), 9) DESC, symbol)::INT AS place,
    symbol, display_name, first_price, last_price, price_change_pct
FROM (
    SELECT symbol, {day()} AS day, first(price ORDER BY ts, seq) AS first_price,
        last(price ORDER BY ts, seq) AS last_price,
        (last_price - first_price) / nullif(first_price, 0) * 100 AS price_change_pct
    FROM {PRICES} GROUP BY symbol, day)
JOIN market_symbols USING (symbol) WHERE price_change_pct != 0 QUALIFY place <= 10"""

PRICE_IN_BTC = f"""
SELECT seq, symbol, ts, close, base_ts, base_close, close / base_close AS relative_price
FROM {POSITIVE_CLOSES} ASOF LEFT JOIN (
    SELECT ts AS base_ts, arg_max(close, seq) AS base_close
    FROM {POSITIVE_CLOSES} WHERE symbol = 'BTCUSDT' GROUP BY ts) ON ts >= base_ts
WHERE symbol != 'BTCUSDT'"""

FEED_GAPS = f"""
SELECT symbol, lag(ts) OVER series AS gap_start, ts AS gap_end,
    (epoch_us(ts) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
    lag(close) OVER series AS close_before, close AS close_after
FROM {CLOSES} WINDOW series AS (PARTITION BY symbol ORDER BY ts, seq) QUALIFY gap_seconds > 60"""

ARCHIVE_QUALITY = f"""
SELECT symbol, {day()} AS day, count(*) AS ticks, (sum(stored) - count(*))::BIGINT AS copies,
    count(*) - count(price + open + high + low + close + volume) AS incomplete,
    count(*) FILTER (close <= 0) AS not_positive,
    count(*) FILTER (price != close) AS price_unlike_close,
    count(*) FILTER (close NOT BETWEEN low AND high) AS outside_day_range
FROM {FINITE_TICKS} JOIN (SELECT seq, count(*) AS stored FROM ticks GROUP BY seq) USING (seq)
GROUP BY ALL"""

RETURN_CORRELATION = f"""
WITH closes AS (
    SELECT symbol, epoch_us({truncate_timestamp("'minute'")}) AS start, last(close ORDER BY ts, seq) AS close
    FROM {POSITIVE_CLOSES} GROUP BY ALL),
moves AS (
    SELECT this.symbol, this.start, ln(this.close / past.close) AS size
    FROM closes this JOIN closes past
        ON past.symbol = this.symbol AND past.start = this.start - 60000000)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS minutes,
    CASE WHEN count(DISTINCT a.size) > 1 AND count(DISTINCT b.size) > 1
        THEN corr(a.size, b.size) END AS correlation
FROM moves a JOIN moves b ON a.start = b.start AND a.symbol < b.symbol
GROUP BY ALL HAVING count(*) >= 3"""

COMOVEMENT_GROUPS = f"""
WITH RECURSIVE kept AS (
    SELECT *, round(correlation, 6) AS strength FROM ({RETURN_CORRELATION})
    WHERE minutes >= 10 AND strength >= 0.5),
partners AS (
    SELECT symbol, first(other ORDER BY strength DESC, other) AS partner
    FROM (
        SELECT symbol_a AS symbol, symbol_b AS other, strength FROM kept
        UNION ALL SELECT symbol_b, symbol_a, strength FROM kept)
    GROUP BY symbol),
links AS (
    SELECT symbol AS here, partner AS there FROM partners
    UNION SELECT partner, symbol FROM partners),
reach AS (
    SELECT symbol, symbol AS member FROM {POSITIVE_CLOSES}
    UNION SELECT symbol, there FROM reach JOIN links ON here = member)
SELECT symbol, partner, min(member) AS group_symbol, count(*) AS group_size
FROM reach LEFT JOIN partners USING (symbol) GROUP BY ALL"""

PRICE_SPIKES = f"""
SELECT seq, symbol, ts, close, close_before, close_after, jump / close_before * 100 AS jump_pct,
    if(close > close_before, 'up', 'down') AS direction
FROM (
    SELECT *, lag(close) OVER series AS close_before, lead(close) OVER series AS close_after,
        least(abs(close - close_before), abs(close - close_after)) AS jump
    FROM {CLOSES} WINDOW series AS (PARTITION BY symbol ORDER BY ts, seq)
    QUALIFY epoch_us(ts) - lag(epoch_us(ts)) OVER series <= 60000000
        AND lead(epoch_us(ts)) OVER series - epoch_us(ts) <= 60000000)
WHERE close_before > 0 AND close_after > 0 AND jump - 0.003 * close_before > 1e-9 * close_before
    AND jump - 4 * abs(close_after - close_before) > 1e-9 * close_before"""

DAILY_VOLATILITY = f"""
WITH minutes AS (
    SELECT symbol, day, epoch_us({truncate_timestamp("'minute'")}) AS minute,
        last(close ORDER BY ts, seq) AS close, max((peak - close) / peak * 100) AS drawdown
    FROM (
        SELECT *, max(close) OVER (PARTITION BY symbol, day ORDER BY ts, seq) AS peak
        FROM (SELECT *, {day()} AS day FROM {POSITIVE_CLOSES}))
    GROUP BY ALL)
SELECT now.symbol, now.day, count(past.close) AS minutes,
    stddev_samp(100 * ln(now.close / past.close)) AS volatility_pct,
    max(now.drawdown) AS max_drawdown_pct
FROM minutes now LEFT JOIN minutes past
    ON past.symbol = now.symbol AND past.day = now.day AND past.minute = now.minute - 60000000
GROUP BY ALL"""
