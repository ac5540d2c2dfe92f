"""Tests for the secret scanner on held-out findings. All keys and passwords are randomly generated."""

import random
import re
import string

import pytest

from tests.llm.corpora import documents, generate_text
from tickloom.llm.secret_scan import (
    build_corpus_dictionary,
    fit_secret_forest,
    redact_secrets,
    scan_secrets,
)

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
FILES_SCHEMA = "doc_id bigint, text string, path string"
WORDS = "your own value goes here read user name from store".split()


def finding(seed):
    rng = random.Random(seed)
    key = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
    )
    digest = rng.randbytes(20).hex()
    value, prefix, path, is_secret = [
        (key, 'api_key = "', "app/main.py", True),
        (digest, "token: ", "deploy/.env", True),
        (key[:10], "password=", None, True),
        (key, 'api_key = "', "tests/main.py", False),
        (digest, "commit ", "app/main.py", False),
        (
            "".join(map(str.title, rng.sample(WORDS, 6))),
            'api_key = "',
            "app/main.py",
            False,
        ),
    ][seed % 6]
    return (
        value,
        f"{generate_text(seed, 3)} {prefix}",
        f'" {generate_text(-seed, 3)}',
        path,
        is_secret,
    )


@pytest.fixture(scope="module")
def dictionary(spark):
    texts = [", ".join(WORDS).title()] * 5 + [None, "", "rare x1y2z3"]
    return build_corpus_dictionary(documents(spark, enumerate(texts)))


@pytest.fixture(scope="module")
def forest(spark, dictionary):
    edge_cases = [
        (None, None, None, None, True),
        ("", None, None, None, False),
        ("unjudged",),
    ]
    rows = [*map(finding, range(300)), *edge_cases, *[finding(0)] * 9]
    return fit_secret_forest(documents(spark, rows, FINDINGS_SCHEMA), dictionary)


def test_dictionary_contains_only_frequent_words(dictionary):
    assert sorted(row.word for row in dictionary.collect()) == sorted(WORDS)


def test_identifies_false_positives_by_words_path_and_context(
    spark, forest, dictionary
):
    cases = [finding(seed) for seed in range(1000, 1120)]
    rows = [(n, case[1] + case[0] + case[2], case[3]) for n, case in enumerate(cases)]
    findings_df = scan_secrets(documents(spark, rows, FILES_SCHEMA), forest, dictionary)
    findings = findings_df.orderBy("doc_id").collect()
    values = [rows[row.doc_id][1][row.start : row.end] for row in findings]
    assert values == [case[0] for case in cases]
    assert sum(row.is_secret == case[4] for row, case in zip(findings, cases)) >= 118
    assert not re.search(
        "Python|Arrow|Pandas|UDF", findings_df._jdf.queryExecution().toString()
    )


def test_scans_and_redacts_edge_case_rows(spark, forest, dictionary, busy_keys):
    long_text = generate_text(0, 40_000, "cc")
    leak = f"{long_text} password={finding(2000)[0]}"
    rows = [
        (None, leak),
        (1, leak),
        (1, leak),
        (2, None),
        (3, ""),
        (4, "see https://a.example/b"),
    ]
    docs = documents(spark, rows, FILES_SCHEMA)
    redacted = redact_secrets(docs, scan_secrets(docs, forest, dictionary))
    assert redacted.columns == docs.columns
    texts = [row.text for row in redacted.orderBy("doc_id").collect()]
    assert texts == [f"{long_text} password=[SECRET]"] * 3 + [
        row[1] for row in rows[3:]
    ]


def test_untrained_forest_flags_every_candidate(spark, dictionary):
    forest = fit_secret_forest(documents(spark, [], FINDINGS_SCHEMA), dictionary)
    findings_df = scan_secrets(
        documents(spark, [(1, "a" * 20)], FILES_SCHEMA), forest, dictionary
    )
    assert findings_df.select("score", "is_secret").collect() == [(1, True)]
    assert (
        scan_secrets(documents(spark, [], FILES_SCHEMA), forest, dictionary).collect()
        == []
    )
