"""Predict prices with the saved models and evaluate prediction accuracy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.aggregates import error_summary
from tickloom.functions.market import error_pct, rsi_zone
from tickloom.functions.times import MINUTE, time_bucket, utc_day
from tickloom.operators.blocks import Blocks, split
from tickloom.operators.indicators import (
    DEFAULT_WINDOWS,
    Windows,
    validate_window_sizes,
    rsi,
    technical_indicators,
)
from tickloom.operators.models import ForecastSpec, PriceModels

# A tick's price columns in model input order; a model uses the last ``sequence_length`` of them.
PRICE_SEQUENCE = ("open", "high", "low", "close", "price")
SEQUENCE_LENGTH = 3

RECENT_CLOSES = ("close_2", "close_1", "close")


def validate_sequence_length(sequence_length: int) -> None:
    """Raise ``ValueError`` unless the length is between 1 and the number of price columns."""
    if sequence_length not in range(1, len(PRICE_SEQUENCE) + 1):
        raise ValueError(
            f"the sequence length must be from 1 to 5, not {sequence_length!r}"
        )


def model_input_columns(sequence_length: int = SEQUENCE_LENGTH) -> Sequence[str]:
    """Return the names of the tick columns used as model inputs."""
    validate_sequence_length(sequence_length)
    return PRICE_SEQUENCE[-sequence_length:]


def add_lag_lead_columns(ticks: DataFrame) -> Blocks:
    """Add the previous two closes, ``next_close`` and ``next_ts`` to each tick."""
    blocks = split(ticks, before=2, after=1).distinct()
    lag_columns = {f"close_{n}": F.lag("close", n).over(blocks.window) for n in (2, 1)}
    lead_columns = {
        f"next_{name}": F.lead(name).over(blocks.window) for name in ("close", "ts")
    }
    return blocks.with_columns(lag_columns | lead_columns)


def predict_prices(
    ticks: DataFrame, models: PriceModels, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add ``predicted_price`` and ``error_pct`` from each tick's own prices, if it has a model."""
    scored = models.forecast(
        ticks, ForecastSpec(model_input_columns(sequence_length), ["predicted_price"])
    )
    return scored.withColumn("error_pct", error_pct("price", "predicted_price"))


def enriched_ticks(
    ticks: DataFrame, models: PriceModels, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Add indicators and a prediction to each tick, chaining the steps to avoid a join."""
    return predict_prices(technical_indicators(ticks, windows), models)


def model_coverage(ticks: DataFrame, models: DataFrame) -> DataFrame:
    """Count the ticks per symbol that can be scored, have missing inputs, or have no model."""
    counts = (
        ticks.where("symbol IS NOT NULL")
        .selectExpr(
            "seq",
            "symbol",
            "low IS NOT NULL AND close IS NOT NULL AND price IS NOT NULL AS complete",
            "low = close AND close = price AS flat",
        )
        .distinct()
        .groupBy("symbol")
        .agg(
            F.count("*").alias("ticks"),
            F.count_if("complete").alias("complete"),
            F.count_if("flat").alias("flat"),
        )
    )
    return (
        counts.join(models.selectExpr("symbol", "true AS has_model"), "symbol", "full")
        .fillna({"has_model": False, "ticks": 0, "complete": 0, "flat": 0})
        .selectExpr(
            "symbol",
            "has_model",
            "ticks",
            "if(has_model, complete, 0) AS scored",
            "if(has_model, ticks - complete, 0) AS unscored",
            "if(has_model, 0, ticks) AS dropped",
            "if(has_model, flat, 0) AS flat",
        )
    )


def sequence_length_sweep(
    ticks: DataFrame, models: PriceModels, lengths: Sequence[int] = (1, 2, 3, 4, 5)
) -> DataFrame:
    """Compare each model's error across sequence lengths, all scored in one pass."""
    specs = [ForecastSpec(model_input_columns(k), [f"predicted_{k}"]) for k in lengths]
    result_structs = [
        F.expr(f"struct({k} sequence_length, predicted_{k} predicted)") for k in lengths
    ]
    deduplicated = models.supported(ticks).where("price > 0").drop("ts").distinct()
    return (
        models.forecast(deduplicated, *specs)
        .select("symbol", "price", F.inline(F.array(*result_structs)))
        .where("predicted IS NOT NULL")
        .groupBy("symbol", "sequence_length")
        .agg(
            F.count("*").alias("scored"),
            *error_summary(error_pct("price", "predicted")),
        )
    )


def error_by_rsi_zone(ticks: DataFrame, models: PriceModels) -> DataFrame:
    """Summarize each model's error by RSI zone, using ``none`` for ticks without an RSI."""
    zone = F.nvl(rsi_zone("rsi"), F.lit("none")).alias("zone")
    ticks_with_zone = rsi(models.supported(ticks)).select(
        "seq", "symbol", zone, *model_input_columns()
    )
    scored = predict_prices(ticks_with_zone, models).where("error_pct IS NOT NULL")
    return scored.groupBy("symbol", "zone").agg(
        F.count("*").alias("ticks"), *error_summary()
    )


def forecast_skill(ticks: DataFrame, models: PriceModels) -> DataFrame:
    """Compare each model's daily error on the next close with a naive no-change baseline."""
    ticks_with_next = add_lag_lead_columns(models.supported(ticks)).own_rows()
    samples = ticks_with_next.select(
        "seq", "symbol", "ts", "next_close", *model_input_columns()
    ).dropna()
    scored = predict_prices(samples, models)
    model_error = error_pct("next_close", "predicted_price")
    naive_error = error_pct("next_close", "close")
    return scored.groupBy("symbol", utc_day("ts").alias("day")).agg(
        F.count("*").alias("cases"),
        F.avg(model_error).alias("model_error_pct"),
        F.avg(naive_error).alias("naive_error_pct"),
        F.count_if(naive_error - model_error > 1e-9).alias("model_wins"),
    )


def next_tick_forecast(ticks: DataFrame, models: PriceModels) -> DataFrame:
    """Forecast each next close from the symbol's last three closes."""
    features = (
        add_lag_lead_columns(models.supported(ticks))
        .own_rows()
        .where("close_2 IS NOT NULL")
    )
    error = error_pct("next_close", "predicted_close").alias("error_pct")
    scored = models.forecast(
        features.drop("next_ts"), ForecastSpec(RECENT_CLOSES, ["predicted_close"])
    )
    return scored.select(
        "seq", "symbol", "ts", "close", "predicted_close", "next_close", error
    )


def multi_step_forecast(
    ticks: DataFrame, models: PriceModels, steps: int = 5
) -> DataFrame:
    """Forecast ``steps`` ticks ahead autoregressively from the last tick of each minute."""
    validate_window_sizes(steps)
    same_minute = time_bucket("ts", MINUTE).eqNullSafe(time_bucket("next_ts", MINUTE))
    features = (
        add_lag_lead_columns(models.supported(ticks))
        .own_rows()
        .where("close_2 IS NOT NULL")
    )
    outputs = [f"step_{step}" for step in range(steps)]
    return (
        models.forecast(
            features.where(~same_minute), ForecastSpec(RECENT_CLOSES, outputs)
        )
        .select("seq", "symbol", "ts", F.posexplode(F.array(*outputs)))
        .selectExpr("seq", "pos + 1 AS step", "symbol", "ts", "col AS predicted_close")
    )
