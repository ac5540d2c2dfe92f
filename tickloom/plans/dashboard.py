"""Dashboard queries over the snapshots fetched from the store."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.charts import refresh_dashboard
from tickloom.operators import dashboard
from tickloom.session import new_scratch_path
from tickloom.sources.inputs import Inputs


def results_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each refresh's records for the selected symbol, or all its records if none match."""
    return dashboard.explode_snapshots(
        Inputs(spark, data_dir).payloads("store_snapshots")
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four metric cards and the price axis bounds for each refresh."""
    snapshots = Inputs(spark, data_dir).payloads("store_snapshots")
    return refresh_dashboard(snapshots, new_scratch_path(spark, "dashboard"))


def dashboard_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price, RSI, MACD, prediction error and Bollinger Band series for each refresh."""
    return dashboard.chart_series(results_scan(spark, data_dir))


def price_prediction_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart series for actual versus predicted price."""
    return dashboard.price_chart(results_scan(spark, data_dir))


def prediction_error_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart series for prediction error."""
    return dashboard.error_chart(results_scan(spark, data_dir))


def rsi_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart series for RSI, with the overbought (70) and oversold (30) thresholds."""
    return dashboard.rsi_chart(results_scan(spark, data_dir))


def macd_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart series for MACD."""
    return dashboard.macd_chart(results_scan(spark, data_dir))


def bollinger_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart series for price and its Bollinger Bands."""
    return dashboard.bands_chart(results_scan(spark, data_dir))
