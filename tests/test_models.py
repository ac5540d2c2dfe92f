"""Tests for scoring with saved models, compared with a pure-Python reference implementation."""

import random

import pytest

from tests import by_hand
from tests.made_up import make_model
from tests.support import frame, collect_rows
from tickloom.operators.models import ForecastSpec, PriceModels, filter_valid_models
from tickloom.operators.predictions import model_input_columns
from tickloom.schemas import PRICE_MODELS
from tickloom.sources.inputs import Inputs

MODELS = {
    "A": make_model(random.Random("A"), "A", 1),
    "B": make_model(random.Random("B"), "B", 5),
}


@pytest.mark.parametrize("broadcast", [True, False])
def test_scores_each_row_with_the_model_for_its_symbol(
    spark, request, monkeypatch, broadcast
):
    if not broadcast:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr("tickloom.operators.models._GROUP_ROWS", 100)
    rng = random.Random(5)
    input_rows = [
        (
            rng.choice(["A", "B", "B", "C", None]),
            *rng.choices([1.0, 2.0, 2.5, None], k=3),
        )
        for _ in range(3000)
    ]
    df = frame(spark, input_rows, "symbol string, x double, y double, z double")
    models = PriceModels(frame(spark, MODELS.values(), PRICE_MODELS))
    scored = collect_rows(
        models.forecast(df, ForecastSpec(["x", "y", "z"], ["next", "after"]))
    )
    assert len(scored) == len(input_rows)
    for row in scored:
        symbol, *prices, first, second = row.values()
        if symbol in MODELS and None not in prices:
            assert first == pytest.approx(
                by_hand.predict(MODELS[symbol], prices), rel=1e-10
            )
            assert second == pytest.approx(
                by_hand.predict(MODELS[symbol], [*prices[1:], first])
            )
        else:
            assert first is second is None
    supported_count = sum(row[0] in MODELS for row in input_rows)
    assert models.supported(df).count() == supported_count
    assert models.unsupported(df).count() == len(input_rows) - supported_count


def test_filters_out_malformed_models(spark, odd_folder):
    models_df = Inputs(spark, odd_folder).table("price_models")
    invalid_df = models_df.join(filter_valid_models(models_df), "symbol", "anti")
    assert {row.symbol for row in invalid_df.collect()} == {
        "AAA",
        "TINYUSDT",
        "btcusdt",
        "",
    }


def test_rejects_duplicate_models_for_a_symbol(spark):
    with pytest.raises(ValueError, match="more than one model"):
        PriceModels(frame(spark, [MODELS["A"]] * 2, PRICE_MODELS))


@pytest.mark.parametrize("length", [0, 6, -1])
def test_rejects_out_of_range_sequence_length(length):
    with pytest.raises(ValueError, match="from 1 to 5"):
        model_input_columns(length)
