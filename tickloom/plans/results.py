"""Batch views and reports over the records posted to the results store."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.charts import ChartTable
from tickloom.operators import records
from tickloom.operators.dashboard import symbol_view
from tickloom.operators.models import filter_valid_models
from tickloom.session import new_scratch_path, materialize
from tickloom.sources.inputs import Inputs


def _read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).payloads("result_posts")


def result_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return indicator and prediction records as a single typed DataFrame."""
    return records.result_records(_read_posts(spark, data_dir))


def enriched_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each indicator record with the prediction for the same tick."""
    numeric_fields = "close", *records.ENRICHED_INDICATOR_FIELDS
    return records.enriched_results(
        materialize(
            records.result_records(_read_posts(spark, data_dir), numeric_fields)
        )
    )


def results_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily batches of posts into the chart table, keyed by symbol and second."""
    chart_table = ChartTable(spark, new_scratch_path(spark, "chart-table"))
    chart_table.load_daily(records.result_records(_read_posts(spark, data_dir)))
    return chart_table.read()


def result_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and duplicate indicator and prediction posts per symbol and day."""
    models_df = filter_valid_models(Inputs(spark, data_dir).table("price_models"))
    posts_df = records.read_posts(_read_posts(spark, data_dir), numbers=()).where(
        records.IS_RECORD
    )
    return records.reconcile(posts_df, models_df)


def store_symbol_view(
    spark: SparkSession,
    data_dir: str,
    choices: tuple[str, ...] = ("BTCUSDT", "ETHUSDT", "NOSUCHUSDT"),
) -> DataFrame:
    """Return chart data for each selected symbol, falling back to all symbols if it is absent."""
    records_df = materialize(
        records.result_records(_read_posts(spark, data_dir), ("price", "rsi"))
    )
    return reduce(
        DataFrame.unionByName, (symbol_view(records_df, symbol) for symbol in choices)
    )


def prediction_accuracy_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for posted predictions per symbol and day."""
    return records.daily_accuracy(
        records.posted_predictions(_read_posts(spark, data_dir))
    )


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten posted predictions with the largest percentage error for each symbol."""
    return records.worst_predictions(
        records.posted_predictions(_read_posts(spark, data_dir))
    )


def error_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of posted prediction errors per symbol."""
    return records.error_quantiles(
        records.posted_predictions(_read_posts(spark, data_dir))
    )
