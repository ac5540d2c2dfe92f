"""Test the CLI commands, which read one table and write another. The email address is fake."""

import inspect

import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpora import documents, generate_text
from tickloom.llm import cli, queries

PASSAGE = generate_text(0, 30)


@pytest.fixture
def run(spark, tmp_path):
    rows = [
        (1, f"a:{PASSAGE}", "aa"),
        (2, f"b;{PASSAGE}", "aa"),
        (3, "to ann@mail.example"),
        (4,),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/in")

    def run_command(*args):
        cli.main([*args, "--input", f"{tmp_path}/in", "--output", f"{tmp_path}/out"])
        return spark.read.parquet(f"{tmp_path}/out")

    return run_command


def test_options_match_operator_parameters():
    for operator, options in cli._OPTIONS.items():
        _, *parameters = inspect.signature(operator).parameters
        assert [f"--{name.replace('_', '-')}" for name in parameters] == list(options)


def test_languages_command_includes_spans_when_requested(run):
    row = run("languages", "--spans").where("doc_id = 3").first()
    assert (row.lang_pred, row.lang_spans) == ("aa", [("aa", 0, 19)])


def test_pack_command_writes_sequences_and_refuses_to_overwrite(run):
    command = (
        "pack",
        "--tokenizer",
        queries.get_tokenizer_path(),
        "--end-id",
        "2",
        "--window",
        "999",
    )
    (sequence,) = run(*command).collect()
    assert sorted(sequence.doc_ids) == [1, 2, 3, 4] and len(sequence.ids) == 4 * 999
    with pytest.raises(AnalysisException, match="already exists"):
        run(*command)
