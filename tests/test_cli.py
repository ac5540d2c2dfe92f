"""Tests for the CLI subcommands, run against the synthetic tables."""

import pytest

from tickloom.cli import main
from tickloom.sources.tables import Table

TICKS_ARG = "--ticks {data}/ticks.parquet"
TOPIC_ARG = "--topic {data}/tick_messages.parquet"
MODELS_ARG = "--models {data}/price_models.parquet"
POSTS_ARG = "--posts {data}/result_posts.parquet"
RESPONSES_ARG = "--responses {data}/ticker_responses.parquet"


@pytest.fixture
def run(spark, odd_folder, tmp_path):
    return lambda line: main(
        [arg.format(data=odd_folder, out=tmp_path) for arg in line.split()]
    )


@pytest.fixture
def table(spark, tmp_path):
    return lambda name: Table(spark, f"{tmp_path}/{name}").read()


@pytest.mark.parametrize(
    "line, written",
    [
        (
            f"follow-topic quotes {TOPIC_ARG} --once --files-per-batch 1 --output",
            "quotes",
        ),
        (f"follow-posts trend {POSTS_ARG} --once --output", "trend"),
        (f"system {RESPONSES_ARG} {MODELS_ARG} --once --output", "store/charts"),
        (
            f"rekey {TOPIC_ARG} --to {{out}}/topic --partitions 3 --once --checkpoint",
            "sent",
        ),
        ("dashboard --snapshots {data}/store_snapshots.parquet --output", ""),
        (f"backfill-predictions {TICKS_ARG} {MODELS_ARG} --output", ""),
        (f"extend-history {TICKS_ARG} --day 2024-03-09 --output", "indicators"),
        (f"screen-topic {TOPIC_ARG} --output", "quarantine"),
        (f"merge-archive {TOPIC_ARG} {TICKS_ARG} --table", ""),
        (f"upsert-charts {POSTS_ARG} --table", ""),
    ],
    ids=lambda text: text.partition(" ")[0],
)
def test_subcommand_writes_output_table(run, table, line, written):
    run(line + " {out}")
    assert table(written).count() > 0


def test_backfill_indicators_applies_window_options(run, table):
    run(
        f"backfill-indicators {TICKS_ARG} --output {{out}} --short-window 5 --long-window 5"
    )
    assert table("indicators").select("macd").distinct().collect() == [(0,)]


def test_backfill_predictions_applies_sequence_length_option(run, table):
    run(
        f"backfill-predictions {TICKS_ARG} {MODELS_ARG} --output {{out}} --sequence-length 5"
    )
    assert table("").where("open IS NULL AND predicted_price IS NOT NULL").isEmpty()


def test_show_dashboard_filters_by_symbol(run, capsys):
    run(f"live-dashboard {POSTS_ARG} --output {{out}} --once")
    run("show-dashboard --store {out} --symbol ETHUSDT")
    stdout = capsys.readouterr().out
    assert "Lowest Price: $" in stdout and "BTCUSDT" not in stdout


def test_indicator_pipeline_repairs_late_records_end_to_end(run, table, capsys):
    run(
        f"publish {RESPONSES_ARG} --topic {{out}}/topic --checkpoint {{out}}/publisher --once"
    )
    run("indicators --topic {out}/topic --output {out}/live --once")
    run("repair --output {out}/live")
    run("compact --table {out}/live/records")
    assert table("live/records").where("late AND bb_mid IS NOT NULL").count() > 0
    assert "/live/records/write=" in capsys.readouterr().out


def test_trained_models_score_republished_archive(spark, run, table, tmp_path):
    run(f"train-models {TICKS_ARG} --output {{out}}/models")
    run(f"republish {TICKS_ARG} --topic {{out}}/topic --key-by-symbol")
    run(
        "predictions --topic {out}/topic --models {out}/models --output {out}/live --once"
    )
    symbols = table("live/records").select("symbol").distinct().collect()
    assert sorted(symbols) == [("BTCUSDT",), ("ETHUSDT",)]
    assert (
        spark.read.parquet(f"{tmp_path}/topic").where("string(msg_key) = 'AAA'").count()
        > 0
    )


def test_named_query_prints_or_writes_results(spark, run, tmp_path, capsys):
    run("query summary_metrics --data {data}")
    assert "BTCUSDT" in capsys.readouterr().out
    run("query summary_metrics --data {data} --output {out}/metrics")
    assert spark.read.parquet(f"{tmp_path}/metrics").count() > 0
