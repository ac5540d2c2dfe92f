"""Tests for message encoding and decoding. Payloads are synthetic, many deliberately corrupted."""

import json
import math
from datetime import datetime, timezone

from tests.support import assert_same_rows, at, frame, collect_rows, run_sql
from tickloom.functions.times import parse_utc_timestamp, format_utc_timestamp, utc_day
from tickloom.operators.messages import (
    decode_messages,
    encode_ticks,
    read_responses,
    validate_messages,
)
from tickloom.plans.shared_sql import FINITE_TICKS
from tickloom.plans.topic import tick_republish
from tickloom.schemas import QUOTE_FIELDS, TICK_FIELDS, TICKS

VALID_MESSAGE = '{"symbol": "A", "close": "1.5", "timestamp": 1}'


def messages(spark, payloads):
    encoded = [
        payload.encode() if isinstance(payload, str) else payload
        for payload in payloads
    ]
    schema = "msg_offset bigint, msg_value binary, msg_time timestamp"
    return frame(spark, enumerate(encoded), schema)


def decode_field_variants(spark, column, json_field, literals):
    ticks = decode_messages(
        messages(spark, [f'{{"{json_field}": {text}}}' for text in literals])
    )
    return dict(zip(literals, (row[column] for row in collect_rows(ticks, "seq"))))


def test_validation_assigns_expected_rejection_reasons(spark):
    expected_reasons = {
        VALID_MESSAGE: None,
        f" \n{VALID_MESSAGE}\t": None,
        '{"symbol": "", "close": 0, "timestamp": 0, "price": NaN, "low": {"close": null}}': None,
        None: "empty",
        "": "empty",
        " ": "not_an_object",
        "null": "not_an_object",
        f"[{VALID_MESSAGE}]": "not_an_object",
        VALID_MESSAGE[:-1]: "not_an_object",
        VALID_MESSAGE + " trailing": "not_an_object",
        VALID_MESSAGE + VALID_MESSAGE: "not_an_object",
        f"{VALID_MESSAGE},{VALID_MESSAGE}": "not_an_object",
        VALID_MESSAGE + ",null]}": "not_an_object",
        VALID_MESSAGE + ',null],"closed":true} junk': "not_an_object",
        VALID_MESSAGE + ',null],"x":[1': "not_an_object",
        VALID_MESSAGE.replace(": 1}", ': {"a": 1, "a": 2}}'): "bad_timestamp",
        VALID_MESSAGE.replace(
            ": 1}", ': [{"x": {"a": 1, "a": 2}}], "low": 1}'
        ): "bad_timestamp",
        VALID_MESSAGE.replace("{", '{"timestamp": {"a": 1, "a": 2}, '): None,
        VALID_MESSAGE.replace('"', "'"): "not_an_object",
        VALID_MESSAGE.encode().replace(b"A", b"\xc3"): "not_an_object",
        r'{"close": "1", "symbol": "A\x}': "not_an_object",
        "{}": "no_symbol",
        VALID_MESSAGE.replace("symbol", "Symbol"): "no_symbol",
        VALID_MESSAGE.replace(": 1}", ': "1"}'): "bad_timestamp",
        VALID_MESSAGE.replace("}", ', "timestamp": "later"}'): "bad_timestamp",
        VALID_MESSAGE.replace("}", ', "close": null}'): "bad_close",
    }
    validated = collect_rows(
        validate_messages(messages(spark, expected_reasons)), "seq"
    )
    assert (
        dict(zip(expected_reasons, (row["reason"] for row in validated)))
        == expected_reasons
    )


def test_read_responses_preserves_text_of_unquoted_numbers(spark):
    literals = ["1.50", "0.00001234", "123456789012.12345678", "-0", "1E+2"]
    template = (
        '{"note": "a \\" 1, ", "x": [-Infinity, 2], "symbol": "7", "lastPrice": %s }'
    )
    responses = [(200, template % literal) for literal in (*literals, "01", "1.")]
    parsed_df = read_responses(frame(spark, responses, "status int, body string"))
    expected = [("7", literal) for literal in literals] + [(None, None)] * 2
    assert parsed_df.select("quote.symbol", "quote.lastPrice").collect() == expected


def test_decodes_only_finite_decimal_numbers(spark):
    valid = {
        "1.50": 1.5,
        '" 2 "': 2,
        '"-3E+2"': -300,
        '"+.5"': 0.5,
        '"7."': 7,
        "1e-3": 0.001,
    }
    invalid = [
        '""',
        '"1,204.50"',
        '"1.5d"',
        '"0x1p3"',
        '"NaN"',
        '"-Infinity"',
        '"1e999"',
        "true",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert decode_field_variants(spark, "price", "price", list(expected)) == expected


def test_timestamps_have_microsecond_precision_from_1970_to_9999(spark):
    expected = {
        "0": datetime(1970, 1, 1, tzinfo=timezone.utc),
        "1.7e9": datetime(2023, 11, 14, 22, 13, 20, tzinfo=timezone.utc),
        "1700000000.0000016": datetime(2023, 11, 14, 22, 13, 20, 2, timezone.utc),
        "253402300799.999999": datetime.max.replace(tzinfo=timezone.utc),
        **dict.fromkeys(
            ["253402300800", "1700000000000", "-1", '"5"', "1e999", "[5]", "true"]
        ),
    }
    assert decode_field_variants(spark, "ts", "timestamp", list(expected)) == expected


def test_timestamp_strings_use_utc_across_dst_transitions(spark):
    valid = ["2024-03-10 02:30:00", "2024-11-03 06:30:00", "1969-12-31 23:59:59"]
    invalid = [
        "2023-02-29 00:00:00",
        "2024-03-10 24:00:00",
        "2024-03-10 02:30:00\n",
        "2024-03-10",
    ]
    ts = parse_utc_timestamp("text")
    actual = frame(spark, zip(valid + invalid), "text string").select(
        format_utc_timestamp(ts), utc_day(ts).cast("string")
    )
    assert actual.collect() == [(text, text[:10]) for text in valid] + [
        (None, None)
    ] * len(invalid)


def test_round_trip_preserves_extreme_tick_values(spark):
    extremes = (
        5e-324,
        1.7976931348623157e308,
        0.1 + 0.2,
        -1e23,
        2e-3,
        123456789.12345679,
    )
    max_timestamp = datetime.max.replace(tzinfo=timezone.utc)
    ticks = frame(
        spark, [(1, 'a"\\\n₮', max_timestamp, *extremes), (2, None, None)], TICKS
    )
    encoded = encode_ticks(ticks).withColumnRenamed("seq", "msg_offset")
    assert collect_rows(
        decode_messages(encoded).select(*TICK_FIELDS), "seq"
    ) == collect_rows(ticks, "seq")


def test_encode_ticks_includes_all_fields_and_supports_symbol_key(spark):
    ticks = frame(spark, [(1, "A", at(0.25), 2.5, math.nan)], TICKS)
    message = encode_ticks(ticks, key=None).first()
    null_fields = dict.fromkeys(QUOTE_FIELDS)
    expected = {
        **null_fields,
        "symbol": "A",
        "price": "2.5",
        "timestamp": at(0.25).timestamp(),
    }
    assert (message.msg_key, json.loads(message.msg_value)) == ("A", expected)


def test_republished_ticks_match_archive(spark, odd_folder):
    replayed = tick_republish(spark, odd_folder).where("msg_key = 'crypto'")
    assert_same_rows(replayed.select(*TICK_FIELDS), run_sql(FINITE_TICKS, odd_folder))
