"""Strict JSON parsing and serialization."""

import re
import secrets
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.numbers import to_column

_READ_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "damage"}
# Randomized so that untrusted input cannot forge the start or end of the envelope.
_SENTINEL = f"s{secrets.token_hex(8)}"
# Captures the text before the next unquoted number, then the number itself.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|-I|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,}\]])"
)


def parse_json_document(text: Column | str, json_type: str) -> Column:
    """Parse exactly one complete UTF-8 JSON value of ``json_type``; return null for other input.

    The type must be a struct, or an array of structs, whose first field is a string. ``from_json``
    alone ignores trailing content and returns partial results for malformed input, so the text is
    wrapped in an envelope whose trailing sentinel is only found after a single, complete value.

    The result is a single-row generator and must be selected as its own aliased column. This stops
    the optimizer from inlining the parse into every downstream filter on its fields.
    """
    array_prefix, first_field = re.match(
        r"(array<)?struct<(\w+) string", json_type
    ).groups()
    sentinel_json = ('[{"%s":"%s"}]' if array_prefix else '{"%s":"%s"}') % (
        first_field,
        _SENTINEL,
    )
    utf8_text = F.try_validate_utf8(to_column(text).cast("string"))
    envelope_json = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), utf8_text, F.lit(f",{sentinel_json}]}}")
    )

    def parse_envelope(item_type: str) -> Column:
        schema = f"{_SENTINEL} array<{item_type}>, damage string"
        return F.array(F.from_json(envelope_json, schema, _READ_OPTIONS))

    def extract_payload(envelope: Column) -> Column:
        items = envelope[_SENTINEL]
        sentinel = F.get(items, 1)[first_field]
        sentinel_matches = (
            F.get(sentinel, 0) if array_prefix else sentinel
        ) == _SENTINEL
        return F.when(sentinel_matches, F.get(items, 0))

    def extract_valid_payload(envelope: Column) -> Column:
        return F.when(envelope["damage"].isNull(), extract_payload(envelope))

    def extract_with_fallback(envelope: Column) -> Column:
        if "variant" not in json_type:
            return extract_valid_payload(envelope)
        # Duplicate keys are valid JSON but unsupported in a variant, so fall back to strings.
        string_payloads = F.transform(
            parse_envelope(json_type.replace("variant", "string")),
            extract_valid_payload,
        )
        fallback_payloads = F.transform(
            F.array_compact(string_payloads),
            lambda item: F.nvl(extract_payload(envelope), item.cast(json_type)),
        )
        return extract_valid_payload(envelope).otherwise(F.get(fallback_payloads, 0))

    return F.explode(F.transform(parse_envelope(json_type), extract_with_fallback))


def quote_numbers(text: Column, fields: Iterable[str]) -> Column:
    """Quote all JSON numbers to preserve precision if any of ``fields`` has an unquoted number."""
    has_unquoted_number = text.rlike(rf'"(?:{"|".join(fields)})"\s*+:\s*+[-\d]')
    return F.when(
        has_unquoted_number, F.regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')
    ).otherwise(text)


def settled(*columns: str) -> Column:
    """Project columns through a generator so that downstream filters do not recompute them."""
    return F.inline_outer(F.array(F.struct(*columns)))


def to_json_document(*fields: Column | str) -> Column:
    """Serialize the fields as a JSON object, including null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
