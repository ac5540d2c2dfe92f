"""Logistic regression, shared by all symbols, for the probability that the next move is up."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.learning.holdout import split_train_test
from tickloom.operators.blocks import split
from tickloom.operators.indicators import DEFAULT_WINDOWS, Windows, add_indicators

# Normalize price distances by Bollinger band width so symbols are comparable across price levels,
# then apply tanh so a spike has no more influence than a large move.
_DISTANCES = ("change", "close - bb_mid", "macd", "macd_hist")
_FEATURES = (
    "sign(change)",
    "rsi / 50 - 1",
    *(
        f"tanh(try_divide(2 * ({distance}), bb_high - bb_low))"
        for distance in _DISTANCES
    ),
)
_PROBABILITY_EPSILON = 1e-6


def build_direction_examples(
    ticks: DataFrame, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Build a labelled example for each tick that has an RSI and a different next close."""
    blocks = split(ticks, before=windows.lookback, after=1).distinct()
    close = F.col("close")
    blocks = blocks.with_columns(
        {
            "change": close - F.lag("close").over(blocks.window),
            "next_change": F.lead("close").over(blocks.window) - close,
        }
    )
    features_sql = ", ".join(f"nvl(nanvl({feature}, 0D), 0D)" for feature in _FEATURES)
    examples = (
        add_indicators(blocks, windows)
        .with_columns(
            {
                "went_up": F.col("next_change") > 0,
                "inputs": F.expr(f"array({features_sql})"),
            }
        )
        .where("rsi IS NOT NULL AND next_change != 0", "went_up", "inputs")
    )
    return split_train_test(examples).withColumn("features", array_to_vector("inputs"))


def train_direction_model(examples: DataFrame, model_path: str) -> None:
    """Fit the model and save it to ``model_path``, which must not already exist."""
    labelled = examples.select(
        "features", F.col("went_up").cast("double").alias("label")
    )
    LogisticRegression(regParam=1e-4, tol=1e-5).fit(labelled).save(model_path)


def score_direction(examples: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's ``up_probability``, smoothed to lie strictly between 0 and 1."""
    up_probability = (
        vector_to_array("probability")[1] * (1 - 2 * _PROBABILITY_EPSILON)
        + _PROBABILITY_EPSILON
    )
    scored = LogisticRegressionModel.load(model_path).transform(examples)
    return scored.select(*examples.columns, up_probability.alias("up_probability"))


def evaluate_direction_model(ticks: DataFrame, model_path: str) -> DataFrame:
    """Train on each symbol's earlier examples and score its later ones with the saved model.

    If the training set is empty, no model is saved and ``up_probability`` defaults to 0.5.
    """
    examples = build_direction_examples(ticks)
    train_df = examples.where("training")
    test_df = examples.where("NOT training")
    if train_df.isEmpty():
        scored = test_df.withColumn("up_probability", F.lit(0.5))
    else:
        train_direction_model(train_df, model_path)
        scored = score_direction(test_df, model_path)
    return scored.select("seq", "symbol", "ts", "went_up", "up_probability")
