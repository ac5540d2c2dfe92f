"""Tests for model training and evaluation on held-out examples."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    get_data_dir,
    load_expected_sql,
    collect_rows,
    run_sql,
    make_tick_series,
)
from tickloom.functions.lstm import LstmWeights, output, forward_pass
from tickloom.learning import direction, lstm_fit, next_close, regimes
from tickloom.operators.models import filter_valid_models
from tickloom.operators.ticks import filter_positive_ticks, filter_valid_ticks
from tickloom.plans import learning, learning_sql
from tickloom.sources.inputs import Inputs
from tickloom.sources.tables import Table


def drop_column(rows, column):
    return [{key: value for key, value in row.items() if key != column} for row in rows]


def compute_losses(pdf, prediction_column):
    return (((pdf[prediction_column] - pdf.next_close) / pdf.span) ** 2).clip(upper=4)


def test_lstm_jacobian_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = rng.normal(size=35)
    sequences = rng.random((3, 6))

    def build_model(flat_weights):
        return LstmWeights(*np.split(flat_weights, [8, 24, 32, 34]))

    def predict(flat_weights):
        return output(
            build_model(flat_weights),
            forward_pass(build_model(flat_weights), sequences),
        )

    finite_diffs = [
        (predict(weights + h) - predict(weights - h)) / 2e-6 for h in np.eye(35) * 1e-6
    ]
    model = build_model(weights)
    jacobian = lstm_fit.compute_jacobian(
        model, sequences, forward_pass(model, sequences)
    )
    assert jacobian == pytest.approx(np.array(finite_diffs), abs=1e-8)


def test_lstm_outperforms_last_close_baseline_on_held_out_examples(spark):
    data_dir = get_data_dir("sf0.01")
    predictions = learning.lstm_training(spark, data_dir)
    expected = run_sql(learning_sql.HELD_OUT_CLOSES, data_dir)
    assert_same_rows(predictions.drop("predicted_close"), expected)
    pdf = pd.DataFrame(collect_rows(predictions))
    assert np.isfinite(pdf.predicted_close).all()
    assert (
        compute_losses(pdf, "predicted_close").sum()
        < 0.96 * compute_losses(pdf, "close").sum()
    )


def test_promotion_requires_outperforming_current_model_and_naive_baseline(spark):
    data_dir = get_data_dir("sf0.01")
    candidate = pd.DataFrame(
        collect_rows(learning.lstm_training(spark, data_dir))
    ).set_index("seq")
    current = pd.DataFrame(
        run_sql(load_expected_sql("next_tick_forecast"), data_dir)
    ).set_index("seq")
    pdf = candidate.assign(current=current.predicted_close)
    prediction_columns = {
        "new_loss": "predicted_close",
        "current_loss": "current",
        "naive_loss": "close",
    }
    expected = pd.DataFrame(
        {
            name: compute_losses(pdf, column)
            for name, column in prediction_columns.items()
        }
    )
    expected = expected.groupby(pdf.symbol).mean()
    actual = pd.DataFrame(
        collect_rows(learning.model_promotion(spark, data_dir), "symbol")
    )
    pd.testing.assert_frame_equal(
        actual.set_index("symbol")[list(prediction_columns)], expected
    )
    assert list(actual.promote_for_forecasts) == list(
        expected.idxmin(axis=1) == "new_loss"
    )

    backfill = pd.DataFrame(
        run_sql(load_expected_sql("prediction_backfill"), data_dir)
    ).set_index("seq")
    examples = pdf[pdf.next_close > 0].assign(guess=backfill.predicted_price)
    mape = (
        (abs(examples.guess / examples.next_close - 1) * 100)
        .groupby(examples.symbol)
        .mean()
    )
    assert list(actual.current_error_pct) == pytest.approx(list(mape), nan_ok=True)
    error_not_improved = actual.new_error_pct >= actual.current_error_pct
    assert (error_not_improved & actual.promote_for_forecasts).any()
    assert not (error_not_improved & actual.promote_for_jobs).any()


def test_lstm_fit_is_sensitive_to_small_input_changes_but_not_block_size(
    spark, monkeypatch
):
    def fit_kernel(perturbation):
        close_1_expr = f"(id % 31 + 1) / 32 + {perturbation} AS close_1"
        examples = spark.range(400).selectExpr(
            "'A' AS symbol", "0D AS close_2", close_1_expr, "id"
        )
        other_exprs = (
            "1D AS close",
            "1D AS span",
            "(id % 31) / 16 + id % 7 / 8 AS next_close",
        )
        return (
            next_close.train_price_models(examples.selectExpr("*", *other_exprs))
            .first()
            .kernel
        )

    baseline_kernel = fit_kernel(0)
    assert fit_kernel(1 / 200) != pytest.approx(baseline_kernel, abs=1e-6)
    monkeypatch.setattr(next_close, "_BLOCK_EXAMPLES", 20)
    monkeypatch.setattr(next_close, "_SUMS_AT_ONCE", 4)
    assert fit_kernel(0) == pytest.approx(baseline_kernel, abs=1e-9)


def test_lstm_weights_do_not_depend_on_partitioning(
    spark, odd_folder, request, tmp_path
):
    ticks = filter_valid_ticks(Inputs(spark, odd_folder).table("ticks"))
    expected = collect_rows(next_close.evaluate_price_models(ticks, str(tmp_path)))
    models = collect_rows(
        filter_valid_models(Table(spark, str(tmp_path)).read()), "symbol"
    )
    assert [model["symbol"] for model in models] == ["BTCUSDT", "ETHUSDT"]
    request.getfixturevalue("as_if_large")
    assert_same_rows(
        next_close.evaluate_price_models(ticks.repartition(5), str(tmp_path)), expected
    )
    assert collect_rows(Table(spark, str(tmp_path)).read(), "symbol") == models


def test_direction_classifier_outperforms_random_baseline(spark):
    data_dir = get_data_dir("sf0.01")
    rows = collect_rows(learning.direction_classifier(spark, data_dir))
    assert_same_rows(
        drop_column(rows, "up_probability"),
        run_sql(learning_sql.HELD_OUT_MOVES, data_dir),
    )
    pdf = pd.DataFrame(rows)
    up_probability = pdf.up_probability
    went_up = pdf.went_up
    assert up_probability.between(0, 1, inclusive="neither").all()
    assert (up_probability.rank()[went_up].mean() - (went_up.sum() + 1) / 2) / (
        ~went_up
    ).sum() > 0.62
    assert -np.log(up_probability.where(went_up, 1 - up_probability)).mean() < math.log(
        2
    )


def test_held_out_data_does_not_leak_into_direction_model(spark, tmp_path):
    ticks = make_tick_series(
        spark, {"A": [100 + 7 * n * n % 11 + n % 2 / 2 for n in range(200)]}
    )
    inverted_tail_ticks = ticks.withColumn(
        "close", F.expr("if(seq < 190, close, 1000 - close)")
    )
    expected, actual = (
        direction.evaluate_direction_model(df, str(tmp_path / name)).where("seq < 189")
        for name, df in (("one", ticks), ("other", inverted_tail_ticks))
    )
    assert expected.count() > 20
    assert_same_rows(expected, actual)


def test_direction_model_handles_edge_cases_and_empty_training_set(
    spark, odd_folder, tmp_path
):
    rows = collect_rows(learning.direction_classifier(spark, odd_folder))
    assert all(0 < row["up_probability"] < 1 for row in rows)
    expected = run_sql(learning_sql.HELD_OUT_MOVES, odd_folder)
    assert_same_rows(drop_column(rows, "up_probability"), expected)
    untrained_df = direction.evaluate_direction_model(
        make_tick_series(spark, {"A": [2, 1, 3]}), str(tmp_path)
    )
    assert untrained_df.select("went_up", "up_probability").collect() == [(True, 0.5)]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_regime_clusters_are_compact_and_reproducible_from_saved_model(
    spark, tmp_path, scale
):
    data_dir = get_data_dir(scale)
    model_path = str(tmp_path / "model")
    labelled_df = regimes.detect_market_regimes(
        filter_positive_ticks(Inputs(spark, data_dir).table("ticks")), model_path
    )
    hourly_df = labelled_df.drop("regime")
    assert_same_rows(hourly_df, run_sql(learning_sql.TRADING_HOURS, data_dir))
    assert_same_rows(
        regimes.assign_regimes(hourly_df, PipelineModel.load(model_path)), labelled_df
    )

    pdf = pd.DataFrame(collect_rows(labelled_df))
    features = pdf[list(regimes.REGIME_FEATURES)]
    scaled_features = (features - features.mean()) / features.std()
    centroids = scaled_features.groupby(pdf.regime).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == pdf.regime).mean() >= 0.99
    assert sq_distances.min(axis=1).sum() <= 0.5 * (scaled_features**2).to_numpy().sum()


def test_identical_hourly_features_form_one_regime(spark, tmp_path):
    ticks = make_tick_series(spark, {"A": [5] * 12, "B": [7] * 12, "THIN": [1, 2]})
    labelled_df = regimes.detect_market_regimes(ticks, str(tmp_path / "model"))
    assert sorted(labelled_df.select("symbol", "regime").collect()) == [
        ("A", 0),
        ("B", 0),
    ]


def test_extreme_outlier_is_assigned_separate_regime(spark, tmp_path):
    closes = {"A": [5] * 12, "B": [7] * 12, "WILD": [1e-300] + [1e300] * 11}
    labelled_df = regimes.detect_market_regimes(
        make_tick_series(spark, closes), str(tmp_path / "model")
    )
    regime_a, regime_b, outlier_regime = (
        row["regime"] for row in collect_rows(labelled_df, "symbol")
    )
    assert regime_a == regime_b != outlier_regime
