"""Test PII detection by format and by context. All addresses, numbers and handles are fake."""

import hashlib
import random
import re

from tests.llm.corpora import documents, generate_text
from tests.support import get_data_dir
from tickloom.llm import queries
from tickloom.llm.pii import Bootstrap, find_personal_data, redact_personal_data


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = [
        sum(divmod(digit * (1 + n % 2), 10))
        for n, digit in enumerate(extract_digits(value)[::-1])
    ]
    return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def by_format(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_format_detection_matches_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"a@..+- (_\n😀é٣",
        "1",
        "25",
        "255.",
        "256.",
        "0.",
        "007.",
        "b.c",
        "4111 1111 1111 1111",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(600)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "9" * 30 + ".1.1.1",
        "+1 (555) 010-0199",
    ]
    texts += ["1 " * 30_000 + "1x", "a@b" + ".c" * 30_000, "é x@y.zz 10.0.0.1 " * 3000]
    actual = (
        find_personal_data(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.base_spans for row in actual] == list(map(by_format, texts))
    assert all(set(row.base_spans) <= set(row.spans) for row in actual)
    assert {span.kind for row in actual[:600] for span in row.base_spans} == set(
        FORMATS
    )


def find_card_like_numbers(text):
    """Find numbers in the sample corpus's 16-digit card format that fail the Luhn check."""
    matches = re.finditer(
        r"(?<![\w.@+-])[0-9]+(?:[ ().-]{1,2}[0-9]++(?![\w@]))*", text, re.ASCII
    )
    return [
        ("card", *match.span())
        for match in matches
        if re.fullmatch("[0-9]{16}", match[0]) and not is_card(match[0])
    ]


def test_detects_pii_in_sample_corpus_without_python_udfs(spark):
    def serialize_spans(spans):
        sorted_spans = sorted(spans, key=lambda span: ([*FORMATS].index(span[0]), span))
        return ",".join("{}:{}:{}".format(*span) for span in sorted_spans)

    data_dir = get_data_dir("sf0.01")
    report_df = queries.personal_data(spark, data_dir)
    texts = dict(
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    for row in report_df.collect():
        spans = by_format(text := texts.pop(row.doc_id))
        counts = [sum(span[0] == kind for span in spans) for kind in FORMATS]
        digest = hashlib.sha256(serialize_spans(spans).encode()).hexdigest()
        assert row[1:] == (
            *counts,
            digest,
            serialize_spans(spans + find_card_like_numbers(text)),
        )
    assert not texts
    assert not re.search(
        "Python|Arrow|Pandas", report_df._jdf.queryExecution().toString()
    )


def make_context_texts():
    handles = [f"user_{n}x" for n in range(4)]
    return [
        *(
            f"{generate_text(n, 9)} contact: p{n}@mail.example {generate_text(-n, 9)}"
            for n in range(30)
        ),
        *(
            f"{generate_text(n, 9)} the 10.0.0.{n} the {generate_text(n + 50, 3)} the end, the"
            for n in range(30)
        ),
        *(f"Contact {handle}, or ping {handle}" for handle in handles),
        "ping ghost_77",
        "the part_4711 is due; user_2x said so",
    ]


def discovered(spark, config):
    rows = find_personal_data(
        documents(spark, enumerate(make_context_texts())), config
    ).collect()
    return sorted(
        (span.kind, row.text[span.start : span.end])
        for row in rows
        for span in set(row.spans) - set(row.base_spans)
    )


def test_context_cues_detect_identifiers_corpus_wide_and_exclude_common_words(spark):
    expected = [("email", f"user_{n}x") for n in (0, 0, 1, 1, 2, 2, 2, 3, 3)]
    assert discovered(spark, Bootstrap(passes=1)) == expected


def test_discovered_identifiers_bootstrap_new_cues(spark, as_if_large):
    values = {value for _, value in discovered(spark, Bootstrap())}
    assert values == {"ghost_77", *(f"user_{n}x" for n in range(4))}


def test_learned_number_patterns_detect_pii_missed_by_format_rules(spark):
    cards = [number for n in range(60) if is_card(number := f"4111 1111 1111 {n:04}")]
    phones = [f"+{n + 8} (555) 010-019{n}" for n in range(4)]
    near_misses = {"4111 1111 1111 1112": "[CARD]", "(555) 010-0142": "[PHONE]"}
    non_pii = ["4111111111111112", "2024-03-16", "555-0142", "1 000 000"]
    docs = documents(spark, enumerate([*near_misses, *non_pii, *cards, *phones]))
    for spellings, expected in ((True, near_misses.values()), (False, near_misses)):
        redacted_df = redact_personal_data(
            docs, Bootstrap(spellings=spellings)
        ).orderBy("doc_id")
        base_redactions = ["[CARD]"] * len(cards) + ["[PHONE]"] * len(phones)
        assert [row.text for row in redacted_df.collect()] == [
            *expected,
            *non_pii,
            *base_redactions,
        ]


def test_redaction_handles_overlapping_spans_and_edge_cases(spark):
    filler = "😀" * 2040
    cases = {
        f"{filler} a@b.cc {filler}, 10.0.0.1.": f"{filler} [EMAIL] {filler}, [IP].",
        "x@10.0.0.1+1 555 010 0199": "[EMAIL][PHONE]",
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    docs = documents(
        spark, [(doc_id, text) for text in cases for doc_id in (1, 1, None)]
    )
    redacted_df = redact_personal_data(docs)
    assert redacted_df.columns == docs.columns
    texts = [row.text for row in redacted_df.collect()]
    assert sorted(texts, key=str) == sorted([*cases.values()] * 3, key=str)


def test_empty_input(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
