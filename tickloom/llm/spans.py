"""Text span matching, extraction and redaction using only built-in expressions.

A span has ``start`` (inclusive) and ``end`` (exclusive) as zero-based code point offsets. These
expressions scale near-linearly with both text length and span count.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHUNK_CHARS = 2048


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    With a plain alias, the optimizer would inline the expression and re-evaluate it in a lambda.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the prefix sums or maxima of non-negative integers using a Hillis-Steele scan."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.zeroifnull(F.get(acc, i - stride)))
        )

    def scan(items: Column) -> Column:
        last_level = F.log2(F.greatest(F.size(items), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_level), items, scan_step)

    return let(values, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as spans with their ``value``."""

    def make_span(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        end_deltas = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(matches, running(end_deltas, operator.add), make_span)
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), to_spans)


def with_context(text: Column, spans: Column, context_chars: int) -> Column:
    """Add up to ``context_chars`` characters of ``before`` and ``after`` context to each span."""

    def add_context(chunks: Column, bound_spans: Column) -> Column:
        return F.transform(
            bound_spans,
            lambda span: span.withField(
                "before",
                _slice_chunks(
                    chunks, F.greatest(span.start - context_chars, F.lit(0)), span.start
                ),
            ).withField(
                "after", _slice_chunks(chunks, span.end, span.end + context_chars)
            ),
        )

    return _apply_if_spans(text, spans, add_context)


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its ``kind``, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first.
    """

    def replace_spans(chunks: Column, bound_spans: Column) -> Column:
        def build_text(max_ends: Column) -> Column:
            def render_segment(span: Column, i: Column) -> Column:
                prev_end = F.zeroifnull(F.get(max_ends, i - 1))
                placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
                return F.when(
                    span.start >= prev_end,
                    F.concat(_slice_chunks(chunks, prev_end, span.start), placeholder),
                )

            suffix = F.substr(text, F.element_at(max_ends, -1) + 1)
            return F.concat(
                F.array_join(F.transform(bound_spans, render_segment), ""), suffix
            )

        return let(running(bound_spans["end"], F.greatest), build_text)

    sorted_spans = F.sort_array(
        F.transform(spans, lambda span: fields(span, "start", "end", "kind"))
    )
    return F.coalesce(_apply_if_spans(text, sorted_spans, replace_spans), text)


def fields(record: Column, *names: str) -> Column:
    """Return a struct containing only the named fields of ``record``."""
    return F.struct(*(record[name].alias(name) for name in names))


def _apply_if_spans(
    text: Column, spans: Column, body: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``body`` to the text's chunks and spans, or return null if there are no spans."""
    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    return let(
        spans,
        lambda bound_spans: F.when(
            F.size(bound_spans) > 0,
            let(chunks, lambda bound_chunks: body(bound_chunks, bound_spans)),
        ),
    )


def _slice_chunks(chunks: Column, start: Column, end: Column) -> Column:
    """Extract a substring from chunks, avoiding a linear code point scan from the text's start."""
    first = (start / _CHUNK_CHARS).cast("int")
    last = (end / _CHUNK_CHARS).cast("int")
    joined_chunks = F.array_join(F.slice(chunks, first + 1, last - first + 1), "")
    return F.substring(joined_chunks, start % _CHUNK_CHARS + 1, end - start)
