"""Indicator and prediction backfills over the full archive."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.indicators import DEFAULT_WINDOWS, Windows, technical_indicators
from tickloom.operators.models import PriceModels
from tickloom.operators.predictions import (
    SEQUENCE_LENGTH,
    model_input_columns,
    predict_prices,
)
from tickloom.operators.ticks import (
    nullify_non_finite,
    is_valid_tick,
    filter_valid_ticks,
)
from tickloom.schemas import INDICATOR_FIELDS, TICKS, build_columns_ddl
from tickloom.session import run_concurrently
from tickloom.sources.tables import Table

INDICATORS_SCHEMA = f"{TICKS}, {build_columns_ddl(INDICATOR_FIELDS, 'double')}"

_log = logging.getLogger(__name__)


class BackfillResult(NamedTuple):
    """The rows written by a backfill and the number of ticks it skipped."""

    rows: DataFrame
    left_out: int


def backfill_indicators(
    ticks: DataFrame, output_dir: str, windows: Windows = DEFAULT_WINDOWS
) -> BackfillResult:
    """Write ``indicators``, partitioned by day, and quarantine invalid ticks in ``unusable``."""
    spark = ticks.sparkSession

    def write_indicators() -> DataFrame:
        valid_ticks = filter_valid_ticks(
            ticks, "close", "open", "high", "low", "volume"
        )
        indicators = technical_indicators(valid_ticks, windows).withColumn(
            "price", F.col("close")
        )
        table = Table(
            spark,
            f"{output_dir}/indicators",
            INDICATORS_SCHEMA,
            day_of="ts",
            in_series=True,
        )
        return table.replace(indicators).drop("day")

    def quarantine_invalid_ticks() -> int:
        invalid_ticks = ticks.where(~is_valid_tick()).distinct()
        return (
            Table(spark, f"{output_dir}/unusable", TICKS).replace(invalid_ticks).count()
        )

    result = BackfillResult(
        *run_concurrently(spark, write_indicators, quarantine_invalid_ticks)
    )
    _log.info("set %d unusable ticks aside", result.left_out)
    return result


def backfill_predictions(
    ticks: DataFrame,
    models: PriceModels,
    path: str,
    sequence_length: int = SEQUENCE_LENGTH,
) -> BackfillResult:
    """Write predictions and errors, partitioned by day, for ticks whose symbol has a model."""
    spark = ticks.sparkSession
    input_columns = model_input_columns(sequence_length)
    numeric_ddl = build_columns_ddl(
        (*input_columns, "predicted_price", "error_pct"), "double"
    )

    def write_predictions() -> DataFrame:
        supported_ticks = nullify_non_finite(
            models.supported(ticks), *input_columns
        ).distinct()
        table = Table(
            spark,
            path,
            f"seq bigint, symbol string, ts timestamp, {numeric_ddl}",
            day_of="ts",
        )
        return table.replace(
            predict_prices(supported_ticks, models, sequence_length)
        ).drop("day")

    unsupported_ticks = models.unsupported(ticks).select("seq").distinct()
    result = BackfillResult(
        *run_concurrently(spark, write_predictions, unsupported_ticks.count)
    )
    _log.info("dropped %d ticks of symbols without a model", result.left_out)
    return result
