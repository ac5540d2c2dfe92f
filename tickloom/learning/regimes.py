"""Cluster the symbols' trading hours into market regimes."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.aggregates import earliest, latest
from tickloom.functions.market import percent_change
from tickloom.functions.times import HOUR, interval_start
from tickloom.operators.blocks import split
from tickloom.session import materialize

REGIME_FEATURES = ("change_pct", "range_pct", "flat_share")


def build_hourly_features(ticks: DataFrame, min_ticks: int = 10) -> DataFrame:
    """Compute price change, range and the fraction of unchanged closes per symbol and UTC hour."""
    keys = ("symbol", "hour_start")
    hourly_ticks = ticks.withColumn("hour_start", interval_start("ts", HOUR))
    blocks = split(hourly_ticks, keys, before=1).distinct()
    is_flat = F.col("close") == F.lag("close").over(blocks.window)
    first_close = earliest("close")
    return (
        blocks.with_columns({"flat": is_flat.cast("int")})
        .own_rows()
        .groupBy(*keys)
        .agg(
            F.count("*").alias("ticks"),
            percent_change(first_close, latest("close")).alias("change_pct"),
            ((F.max("close") - F.min("close")) / first_close * 100).alias("range_pct"),
            F.avg("flat").alias("flat_share"),
        )
        .where(F.col("ticks") >= min_ticks)
        .drop("ticks")
    )


def fit_regimes(
    hourly_features: DataFrame, num_regimes: int = 4, seed: int = 0
) -> PipelineModel:
    """Standardize the hourly features and cluster them with k-means."""
    scaler = StandardScaler(withMean=True, inputCol="traits", outputCol="features")
    kmeans = KMeans(
        k=num_regimes, seed=seed, maxIter=100, tol=1e-3, predictionCol="regime"
    )
    return Pipeline(stages=[scaler, kmeans]).fit(
        _with_clipped_features(hourly_features)
    )


def assign_regimes(hourly_features: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a ``regime`` column identifying each hour's nearest centroid."""
    return model.transform(_with_clipped_features(hourly_features)).select(
        *hourly_features.columns, "regime"
    )


def detect_market_regimes(
    ticks: DataFrame, model_path: str, num_regimes: int = 4
) -> DataFrame:
    """Fit the regime pipeline, save it to a path that must not exist, and label each hour.

    With fewer than two distinct feature vectors, no model is saved and all hours get regime 0.
    """
    hourly_features = materialize(build_hourly_features(ticks).hint("rebalance"))
    if len(hourly_features.select(*REGIME_FEATURES).distinct().take(2)) < 2:
        return hourly_features.withColumn("regime", F.lit(0))
    model = fit_regimes(hourly_features, num_regimes)
    model.save(model_path)
    return assign_regimes(hourly_features, model)


def _with_clipped_features(hourly_features: DataFrame) -> DataFrame:
    """Add the feature vector, clipped so that an extreme quote cannot overflow the variance."""
    clipped = (
        F.expr(f"greatest(least({name}, 1e100), -1e100)") for name in REGIME_FEATURES
    )
    return hourly_features.withColumn("traits", array_to_vector(F.array(*clipped)))
