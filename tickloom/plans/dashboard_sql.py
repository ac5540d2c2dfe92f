"""DuckDB reference queries for ``plans.dashboard``."""

from tickloom.plans.shared_sql import (
    AXIS_BOUNDS,
    CARD_TEXTS,
    ERROR_PCT,
    HAS_SYMBOL_AND_TS,
    RECORD_FIELDS,
    ZONE,
    json_of_type,
    metrics,
    with_indicators,
)

RESULTS_SCAN = f"""
SELECT refresh_id, position,
    count(*) FILTER (symbol = chosen_symbol) OVER refresh = 0 AS fallback,
    symbol, ts, price, close, volume, predicted_price
FROM (
    SELECT *, {RECORD_FIELDS}
    FROM (
        SELECT refresh_id, chosen_symbol, unnest(records) AS record,
            generate_subscripts(records, 1)::INT AS position
        FROM (
            SELECT *, json_extract({json_of_type("body", "ARRAY")}, '$[*]') AS records
            FROM store_snapshots WHERE status = 200)))
WINDOW refresh AS (PARTITION BY refresh_id)
QUALIFY bool_and(json_type(record) IS NOT DISTINCT FROM 'OBJECT') OVER refresh
    AND (fallback OR symbol = chosen_symbol)"""

DASHBOARD_REFRESH = f"""
SELECT *, {CARD_TEXTS}
FROM (
    SELECT refresh_id, symbol, count(*) AS records, {metrics("ts, position")}, {AXIS_BOUNDS}
    FROM ({RESULTS_SCAN}) WHERE {HAS_SYMBOL_AND_TS} AND price IS NOT NULL GROUP BY refresh_id, symbol)"""

_CHART_RECORDS = (
    f"(FROM ({RESULTS_SCAN}) WHERE {HAS_SYMBOL_AND_TS} AND close IS NOT NULL)"
)


def _build_chart_sql(series_cols: str) -> str:
    return f"""
SELECT refresh_id, position, symbol, ts, {series_cols}
FROM (
    SELECT *, {ERROR_PCT} AS error_pct, {ZONE} AS zone
    FROM {with_indicators(_CHART_RECORDS, "PARTITION BY refresh_id, symbol ORDER BY ts, position")})"""


DASHBOARD_CHART_SERIES = _build_chart_sql(
    "price, predicted_price, error_pct, rsi, zone, macd, macd_signal, macd_hist, bb_high, bb_low"
)
PRICE_PREDICTION_SERIES = _build_chart_sql("price, predicted_price")
PREDICTION_ERROR_SERIES = _build_chart_sql("error_pct")
RSI_SERIES = _build_chart_sql("rsi, 70 AS overbought, 30 AS oversold")
MACD_SERIES = _build_chart_sql("close, macd, macd_signal, macd_hist")
BOLLINGER_SERIES = _build_chart_sql("price, bb_high, bb_low")
