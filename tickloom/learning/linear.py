"""A linear forecast of each symbol's next return, as a baseline for the saved models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.learning.holdout import split_train_test
from tickloom.operators.blocks import BY_SYMBOL, split
from tickloom.operators.skew import lookup_join


def fit_linear_forecasts(
    ticks: DataFrame, min_examples: int = 50, l2_penalty: float = 0.001
) -> DataFrame:
    """Fit ``y = intercept + weight_1 * r1 + weight_2 * r2`` to each symbol's percent log returns.

    ``r1`` and ``r2`` are lags 1 and 2 of ``y``. The ridge regression is solved in closed form from
    covariances computed in one pass, and evaluated against a naive zero-return baseline.
    """
    blocks = split(ticks, before=3).distinct()
    log_return = F.log(F.col("close") / F.lag("close").over(blocks.window)) * 100
    blocks = blocks.with_columns({"y": log_return})
    blocks = blocks.with_columns(
        {f"r{n}": F.lag("y", n).over(blocks.window) for n in (1, 2)}
    )
    examples = split_train_test(
        blocks.where("r2 IS NOT NULL", "y", "r1", "r2"), min_examples
    )

    determinant = "(s11 * s22 - s12 * s12)"
    coefficients = (
        examples.where("training")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("train_rows"),
            *(F.avg(name).alias(f"mean_{name}") for name in ("y", "r1", "r2")),
            *(
                (F.count("*") * F.var_pop(f"r{n}") + l2_penalty).alias(f"s{n}{n}")
                for n in (1, 2)
            ),
            *(
                (F.count("*") * F.covar_pop(f"r{n}", "y")).alias(f"s{n}y")
                for n in (1, 2)
            ),
            (F.count("*") * F.covar_pop("r1", "r2")).alias("s12"),
        )
        .selectExpr(
            "symbol",
            "train_rows",
            f"try_divide(s22 * s1y - s12 * s2y, {determinant}) AS weight_1",
            f"try_divide(s11 * s2y - s12 * s1y, {determinant}) AS weight_2",
            "mean_y - weight_1 * mean_r1 - weight_2 * mean_r2 AS intercept",
        )
    )
    coefficient_columns = ("intercept", "weight_1", "weight_2")
    return (
        lookup_join(examples.where("NOT training"), coefficients, BY_SYMBOL)
        .groupBy("symbol", "train_rows")
        .agg(
            F.count("*").alias("test_rows"),
            *(F.max(name).alias(name) for name in coefficient_columns),
            F.expr(
                "sqrt(avg(pow(y - intercept - weight_1 * r1 - weight_2 * r2, 2))) AS test_rmse"
            ),
            F.expr("sqrt(avg(y * y)) AS naive_rmse"),
        )
    )
