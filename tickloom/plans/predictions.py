"""Queries that score the archived ticks with saved models and evaluate the predictions."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.backfills import backfill_predictions
from tickloom.operators import predictions
from tickloom.operators.models import PriceModels, filter_valid_models
from tickloom.operators.predictions import PRICE_SEQUENCE, model_input_columns
from tickloom.operators.ticks import nullify_non_finite, filter_valid_ticks
from tickloom.schemas import INDICATOR_FIELDS
from tickloom.session import new_scratch_path
from tickloom.sources.inputs import Inputs


def _read_ticks_and_models(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, PriceModels]:
    inputs = Inputs(spark, data_dir)
    return inputs.table("ticks"), PriceModels(inputs.table("price_models"))


def prediction_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill predictions and their errors for the full archive and return the output table."""
    ticks, models = _read_ticks_and_models(spark, data_dir)
    return backfill_predictions(
        ticks, models, new_scratch_path(spark, "prediction-backfill")
    ).rows


def enriched_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each tick with the indicators and prediction needed by the five dashboard charts."""
    ticks, models = _read_ticks_and_models(spark, data_dir)
    df = predictions.enriched_ticks(
        filter_valid_ticks(ticks, "close", *model_input_columns()), models
    )
    tick_cols = ("seq", "symbol", "ts", "price", "close")
    return df.select(*tick_cols, *INDICATOR_FIELDS, "predicted_price", "error_pct")


def model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's ticks that are scored, cannot be scored, or have no model."""
    inputs = Inputs(spark, data_dir)
    ticks = nullify_non_finite(inputs.table("ticks"), *model_input_columns())
    return predictions.model_coverage(
        ticks, filter_valid_models(inputs.table("price_models"))
    )


def sequence_length_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error for input sequences of one to five of a tick's price columns."""
    ticks, models = _read_ticks_and_models(spark, data_dir)
    return predictions.sequence_length_sweep(
        nullify_non_finite(ticks, *PRICE_SEQUENCE), models
    )


def error_by_rsi_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each model's prediction error by RSI zone."""
    ticks, models = _read_ticks_and_models(spark, data_dir)
    return predictions.error_by_rsi_zone(
        filter_valid_ticks(ticks, "close", *model_input_columns()), models
    )


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's daily next-close error with a naive no-change baseline."""
    ticks, models = _read_ticks_and_models(spark, data_dir)
    positive_ticks = filter_valid_ticks(ticks, "close", *model_input_columns()).where(
        "close > 0"
    )
    return predictions.forecast_skill(positive_ticks, models)


def next_tick_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each next close from the last three closes and compute the error."""
    ticks, models = _read_ticks_and_models(spark, data_dir)
    return predictions.next_tick_forecast(filter_valid_ticks(ticks), models)


def multi_step_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next five closes at the last tick of each minute."""
    ticks, models = _read_ticks_and_models(spark, data_dir)
    return predictions.multi_step_forecast(filter_valid_ticks(ticks), models)
