"""Encode feed responses and archived ticks as messages, and decode messages into ticks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.documents import (
    parse_json_document,
    quote_numbers,
    settled,
    to_json_document,
)
from tickloom.functions.numbers import finite_or_null, parse_number
from tickloom.functions.times import from_epoch_seconds, to_epoch_seconds
from tickloom.schemas import (
    FEED_FIELDS,
    FEED_JSON,
    QUOTE_FIELDS,
    build_tick_json_schema,
)

MESSAGE_KEY = "crypto"
OUTCOMES = ("good", "refused", "unanswered", "unreadable")

# Matches decoded ticks that have all the fields required for a close price series.
IS_VALID_TICK = "symbol IS NOT NULL AND ts IS NOT NULL AND close IS NOT NULL"

REJECTED_MESSAGES_SCHEMA = (
    "msg_offset bigint, msg_time timestamp, reason string, msg_value binary"
)


def read_responses(responses: DataFrame) -> DataFrame:
    """Parse each feed response into ``quote`` and classify it as one of ``OUTCOMES``."""
    outcome = F.expr(
        "CASE WHEN status IS NULL THEN 'unanswered' WHEN status != 200 THEN 'refused' "
        "WHEN quote IS NULL THEN 'unreadable' ELSE 'good' END"
    )
    body = quote_numbers(
        F.try_validate_utf8("body"), dict.fromkeys(FEED_FIELDS.values())
    )
    quote = parse_json_document(F.when(F.col("status") == 200, body), FEED_JSON)
    return responses.withColumn("quote", quote).withColumn("outcome", outcome)


def outcome_counts() -> list[Column]:
    """Return aggregates that count the rows of ``read_responses`` by outcome."""
    return [
        F.count_if(F.col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES
    ]


def encode_quotes(parsed: DataFrame, key: str | None = MESSAGE_KEY) -> DataFrame:
    """Encode each ``good`` row of ``read_responses`` as a message, keeping numbers as strings.

    If ``key`` is None, messages are keyed by symbol so the topic can use multiple partitions.
    """
    fields = {name: F.col(f"quote.{source}") for name, source in FEED_FIELDS.items()}
    return _build_messages(
        parsed.where("outcome = 'good'"), "request_id", fields, "fetched_at", key
    )


def encode_ticks(ticks: DataFrame, key: str | None = MESSAGE_KEY) -> DataFrame:
    """Encode each tick as a message whose numbers round-trip through ``decode_messages``."""
    numeric_fields = {
        name: finite_or_null(name).cast("string") for name in QUOTE_FIELDS
    }
    return _build_messages(
        ticks, "seq", {"symbol": F.col("symbol"), **numeric_fields}, "ts", key
    )


def _build_messages(
    df: DataFrame,
    seq_column: str,
    fields: dict[str, Column],
    ts_column: str,
    key: str | None,
) -> DataFrame:
    fields = {**fields, "timestamp": to_epoch_seconds(ts_column)}
    return df.select(
        F.col(seq_column).alias("seq"),
        (fields["symbol"] if key is None else F.lit(key)).alias("msg_key"),
        to_json_document(*(value.alias(name) for name, value in fields.items())).alias(
            "msg_value"
        ),
    )


def decode_values(
    df: DataFrame, json_column: str, numeric_fields: Sequence[str] = QUOTE_FIELDS
) -> DataFrame:
    """Parse a tick JSON column and add ``symbol``, ``ts``, the numeric fields and ``is_object``.

    Malformed input never raises, and an unparseable field nulls only its own column.
    """
    columns = {
        "symbol": F.col("_tick.symbol"),
        "ts": from_epoch_seconds(F.to_json("_tick.timestamp")),
        **{name: parse_number(f"_tick.{name}") for name in numeric_fields},
        "is_object": F.isnotnull("_tick"),
    }
    parsed = df.withColumn(
        "_tick",
        parse_json_document(json_column, build_tick_json_schema(numeric_fields)),
    )
    return parsed.withColumns(columns).select(*df.columns, settled(*columns))


def decode_messages(
    messages: DataFrame, numeric_fields: Sequence[str] = QUOTE_FIELDS
) -> DataFrame:
    """Add the decoded tick columns to each message, using the offset as ``seq``."""
    return decode_values(messages, "msg_value", numeric_fields).withColumn(
        "seq", F.col("msg_offset")
    )


def topic_ticks(
    messages: DataFrame, numeric_fields: Sequence[str] = QUOTE_FIELDS
) -> DataFrame:
    """Decode messages and return the valid ticks with their broker timestamp, ``msg_time``."""
    ticks = decode_messages(messages, numeric_fields).where(IS_VALID_TICK)
    return ticks.select("seq", "symbol", "ts", *numeric_fields, "msg_time")


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and set a rejection ``reason`` on those that are not valid ticks.

    Only rejected messages keep their raw ``msg_value``, so the result is cheap to cache.
    """
    reason = F.expr(
        "CASE WHEN nvl(length(msg_value), 0) = 0 THEN 'empty' "
        "WHEN NOT is_object THEN 'not_an_object' WHEN symbol IS NULL THEN 'no_symbol' "
        "WHEN ts IS NULL THEN 'bad_timestamp' WHEN close IS NULL THEN 'bad_close' END"
    )
    payload = "if(reason IS NULL, NULL, msg_value) AS msg_value"
    validated = decode_messages(messages).withColumn("reason", reason)
    return validated.selectExpr(
        "seq", "symbol", "ts", *QUOTE_FIELDS, "msg_time", "reason", payload
    )


def accepted_ticks(validated: DataFrame) -> DataFrame:
    """Return the ticks that passed ``validate_messages``."""
    return validated.where("reason IS NULL").drop("msg_time", "reason", "msg_value")


def rejected_messages(validated: DataFrame) -> DataFrame:
    """Return the rejected messages with their raw payloads, rebalanced into few partitions."""
    rejected = validated.where("reason IS NOT NULL").hint("rebalance")
    return rejected.selectExpr("seq AS msg_offset", "msg_time", "reason", "msg_value")
