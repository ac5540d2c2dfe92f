"""Parse, serialize and report on the records that the two live jobs post to the results store."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.aggregates import error_summary, price_axis, quantiles
from tickloom.functions.documents import parse_json_document, settled, to_json_document
from tickloom.functions.market import error_pct
from tickloom.functions.numbers import parse_number
from tickloom.functions.times import parse_utc_timestamp, format_utc_timestamp, utc_day
from tickloom.operators.blocks import BY_SYMBOL
from tickloom.operators.skew import lookup_join, top_k_per_group
from tickloom.schemas import (
    INDICATOR_RECORD_FIELDS,
    PREDICTION_RECORD_FIELDS,
    RECORD_NUMERIC_FIELDS,
    build_record_json_schema,
)

IS_RECORD = "symbol IS NOT NULL AND ts IS NOT NULL"
# Records have no tick ID, so this composite key is assumed to identify a tick.
TICK_KEY = ("symbol", "ts", "close")
ENRICHED_INDICATOR_FIELDS = ("rsi", "bb_high", "bb_low", "macd")


def record_columns(struct_column: str, numbers: Sequence[str]) -> dict[str, Column]:
    """Extract typed ``symbol``, ``ts`` and numeric columns from a parsed record struct."""
    return {
        "symbol": F.col(f"{struct_column}.symbol"),
        "ts": parse_utc_timestamp(f"{struct_column}.timestamp"),
        **{name: parse_number(f"{struct_column}.{name}") for name in numbers},
    }


def read_posts(
    posts: DataFrame, numbers: Sequence[str] = RECORD_NUMERIC_FIELDS
) -> DataFrame:
    """Add the parsed record columns to each post.

    ``predicted_price`` is always parsed because it determines the record's ``kind``.
    """
    numbers = list(dict.fromkeys([*numbers, "predicted_price"]))
    columns = record_columns("_record", numbers)
    return (
        posts.withColumn(
            "_record", parse_json_document("body", build_record_json_schema(numbers))
        )
        .withColumns(columns)
        .withColumn(
            "kind", F.expr("if(predicted_price IS NULL, 'indicator', 'prediction')")
        )
        .select(*posts.columns, settled("kind", *columns))
    )


def result_records(
    posts: DataFrame, numbers: Sequence[str] = RECORD_NUMERIC_FIELDS
) -> DataFrame:
    """Parse indicator and prediction records into one typed table, dropping invalid posts."""
    return read_posts(posts, numbers).where(IS_RECORD).drop("body")


def serialize_records(records: DataFrame) -> DataFrame:
    """Serialize each record to JSON, including only the fields for its ``kind``."""
    body = F.when(
        F.col("kind") == "prediction", to_json_document(*PREDICTION_RECORD_FIELDS)
    )
    body = body.otherwise(to_json_document(*INDICATOR_RECORD_FIELDS))
    timestamped = records.withColumn("timestamp", format_utc_timestamp("ts"))
    return timestamped.select("post_id", "symbol", "kind", body.alias("body"))


def enriched_results(records: DataFrame) -> DataFrame:
    """Left join each indicator record to the latest prediction posted for the same tick.

    The records are scanned twice, so materialize them first unless they come from the store.
    """
    latest_predictions = (
        records.where("kind = 'prediction' AND close IS NOT NULL")
        .groupBy(*TICK_KEY)
        .agg(
            F.max("post_id").alias("prediction_post_id"),
            F.max_by("predicted_price", "post_id").alias("predicted_price"),
        )
    )
    indicators = records.where("kind = 'indicator'").select(
        "post_id", *TICK_KEY, *ENRICHED_INDICATOR_FIELDS
    )
    return lookup_join(indicators, latest_predictions, TICK_KEY, "left").selectExpr(
        *indicators.columns,
        "prediction_post_id",
        "predicted_price",
        "if(bb_low IS NULL OR bb_high IS NULL, NULL, predicted_price BETWEEN bb_low AND bb_high) "
        "AS prediction_in_bands",
    )


def reconcile(records: DataFrame, models: DataFrame) -> DataFrame:
    """Count duplicate posts and the seconds missing one job's post, per symbol and day.

    Records with a ``body`` column are compared by its SHA-256 digest to avoid shuffling the
    payloads. Records from the store are compared by their numeric fields.
    """
    content_key = (
        [F.unhex(F.sha2("body", 256))]
        if "body" in records.columns
        else RECORD_NUMERIC_FIELDS
    )
    post_counts = records.groupBy("symbol", "ts", "kind", *content_key).count()
    per_second = post_counts.groupBy("symbol", "ts").agg(
        F.expr("any(kind = 'indicator') AS indicator"),
        F.expr("any(kind = 'prediction') AS prediction"),
        F.expr("sum(count - 1) AS repeats"),
    )
    per_day = per_second.groupBy("symbol", utc_day("ts").alias("day")).agg(
        F.expr("count_if(indicator AND prediction) AS both_seconds"),
        F.expr("count_if(NOT prediction) AS indicator_only_seconds"),
        F.expr("count_if(NOT indicator) AS prediction_only_seconds"),
        F.expr("sum(repeats) AS repeated_posts"),
    )
    return per_day.join(models.select("symbol", "units"), "symbol", "left").selectExpr(
        "symbol", "day", "units IS NOT NULL AS has_model", *per_day.columns[2:]
    )


def posted_predictions(posts: DataFrame) -> DataFrame:
    """Return the prediction records that have a price, each with its ``error_pct``."""
    records = result_records(posts, ("price",)).dropna(
        subset=["price", "predicted_price"]
    )
    return records.withColumn("error_pct", error_pct("price", "predicted_price"))


def daily_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute prediction error metrics and the price range per symbol and day."""
    return predictions.groupBy("symbol", utc_day("ts").alias("day")).agg(
        F.count("*").alias("predictions"),
        *error_summary(),
        F.expr("sqrt(avg(pow(predicted_price - price, 2)))").alias("rmse"),
        F.expr("count_if(predicted_price > price)").alias("too_high"),
        *price_axis(),
    )


def worst_predictions(predictions: DataFrame, k: int = 10) -> DataFrame:
    """Deduplicate predictions and return the ``k`` with the largest errors for each symbol."""
    columns = ("ts", "price", "predicted_price", "error_pct")
    grouped = predictions.where("price > 0").groupBy("symbol", *columns)
    order = [F.round("error_pct", 9).desc(), F.col("post_id")]
    ranked = top_k_per_group(
        grouped.agg(F.min("post_id").alias("post_id")), BY_SYMBOL, order, k
    )
    return ranked.select("symbol", "place", "post_id", *columns)


def error_quantiles(predictions: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 prediction error for each symbol."""
    percentiles = quantiles("error_pct", p50=0.5, p90=0.9, p99=0.99)
    grouped = predictions.where("price > 0").groupBy("symbol")
    return grouped.agg(F.count("*").alias("predictions"), *percentiles)
