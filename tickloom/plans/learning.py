"""Model training and evaluation queries over the archived ticks."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.learning import direction, linear, next_close, regimes
from tickloom.operators.models import PriceModels
from tickloom.operators.predictions import model_input_columns
from tickloom.operators.ticks import filter_positive_ticks, filter_valid_ticks
from tickloom.session import new_scratch_path
from tickloom.sources.inputs import Inputs


def lstm_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a next-close LSTM for each symbol, and return its held-out forecasts."""
    ticks = filter_valid_ticks(Inputs(spark, data_dir).table("ticks"))
    scored = next_close.evaluate_price_models(
        ticks, new_scratch_path(spark, "price-models")
    )
    return scored.select(
        "seq", "symbol", "close", "span", "next_close", "predicted_close"
    )


def model_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which newly trained models to promote for forecasts, and which for the prediction jobs."""
    inputs = Inputs(spark, data_dir)
    ticks = filter_valid_ticks(inputs.table("ticks"), "close", *model_input_columns())
    current_models = PriceModels(inputs.table("price_models"))
    return next_close.compare_models(
        ticks, current_models, new_scratch_path(spark, "price-models")
    )


def linear_forecast_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model of each symbol's next return and report its held-out error."""
    return linear.fit_linear_forecasts(
        filter_positive_ticks(Inputs(spark, data_dir).table("ticks"))
    )


def direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the indicators and predict the probability of a rise after each held-out tick."""
    ticks = filter_valid_ticks(Inputs(spark, data_dir).table("ticks"))
    return direction.evaluate_direction_model(
        ticks, new_scratch_path(spark, "direction-model")
    )


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each symbol's trading hours into four regimes by change, range and share of flat ticks."""
    ticks = filter_positive_ticks(Inputs(spark, data_dir).table("ticks"))
    return regimes.detect_market_regimes(ticks, new_scratch_path(spark, "regime-model"))
