"""Schemas for the input tables and their JSON payloads."""

from collections.abc import Iterable


def build_columns_ddl(names: Iterable[str], data_type: str) -> str:
    """Return a DDL string for columns that share a data type."""
    return ", ".join(f"{name} {data_type}" for name in names)


QUOTE_FIELDS = ("price", "open", "high", "low", "close", "volume")
INDICATOR_FIELDS = (
    "rsi",
    "bb_high",
    "bb_low",
    "bb_mid",
    "macd",
    "macd_signal",
    "macd_hist",
)
TICK_FIELDS = ("seq", "symbol", "ts", *QUOTE_FIELDS)

# Fields of the two record types posted to the results store.
INDICATOR_RECORD_FIELDS = ("symbol", *QUOTE_FIELDS, "timestamp", *INDICATOR_FIELDS)
PREDICTION_RECORD_FIELDS = (
    "symbol",
    "price",
    "volume",
    "open",
    "high",
    "low",
    "close",
    "timestamp",
    "predicted_price",
)
RECORD_NUMERIC_FIELDS = (*QUOTE_FIELDS, *INDICATOR_FIELDS, "predicted_price")

# Maps each tick message field to its source field in the feed response.
FEED_FIELDS = {
    "symbol": "symbol",
    "price": "lastPrice",
    "open": "openPrice",
    "high": "highPrice",
    "low": "lowPrice",
    "close": "lastPrice",
    "volume": "volume",
}

TICKS = f"seq bigint, symbol string, ts timestamp, {build_columns_ddl(QUOTE_FIELDS, 'double')}"
TICK_MESSAGES = (
    "msg_offset bigint, msg_key binary, msg_value binary, topic string, msg_partition int, "
    "msg_time timestamp, msg_time_type int"
)
TICKER_RESPONSES = (
    "request_id bigint, symbol string, status int, body string, fetched_at timestamp"
)
RESULT_POSTS = "post_id bigint, posted_at timestamp, body string"
STORE_SNAPSHOTS = "refresh_id bigint, chosen_symbol string, status int, body string, fetched_at timestamp"
MARKET_SYMBOLS = "symbol string, display_name string"
PRICE_MODELS = (
    "symbol string, units int, kernel array<double>, recurrent_kernel array<double>, "
    "bias array<double>, dense_kernel array<double>, dense_bias double"
)
RESULT_RECORDS = (
    "post_id bigint, posted_at timestamp, kind string, symbol string, ts timestamp, "
    + build_columns_ddl(RECORD_NUMERIC_FIELDS, "double")
)

FEED_JSON = (
    f"struct<{build_columns_ddl(dict.fromkeys(FEED_FIELDS.values()), 'string')}>"
)


def build_tick_json_schema(numeric_fields: Iterable[str]) -> str:
    """Return the JSON schema for a tick message's symbol, timestamp and ``numeric_fields``.

    The timestamp is a variant, which preserves its exact digits and whether it was quoted.
    """
    return f"struct<{build_columns_ddl(('symbol', *numeric_fields), 'string')}, timestamp variant>"


def build_record_json_schema(numeric_fields: Iterable[str]) -> str:
    """Return the JSON schema for a result record's symbol, timestamp and ``numeric_fields``."""
    return f"struct<{build_columns_ddl(('symbol', 'timestamp', *numeric_fields), 'string')}>"
