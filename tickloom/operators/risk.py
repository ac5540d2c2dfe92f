"""Price volatility and drawdown metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.aggregates import latest
from tickloom.functions.times import MINUTE, time_bucket, utc_day
from tickloom.operators.blocks import split


def daily_volatility(ticks: DataFrame) -> DataFrame:
    """Compute volatility and maximum drawdown per symbol and UTC day.

    Volatility is the sample standard deviation of log returns between the last closes of
    consecutive minutes. Drawdown is measured from the day's running maximum close. Closes must be
    positive. A high-volume day is split across blocks; only its per-minute aggregates (at most
    1,440 rows) are processed in a single task.
    """
    keys = ("symbol", "day")
    per_minute = (
        split(ticks.withColumn("day", utc_day("ts")), keys)
        .distinct()
        .running({"peak": (F.max, F.col("close"))})
        .own_rows()
        .groupBy(*keys, time_bucket("ts", MINUTE).alias("minute"))
        .agg(
            F.log(latest("close")).alias("level"),
            F.expr("max((peak - close) / peak) AS fall"),
        )
    )
    day_window = Window.partitionBy(*keys).orderBy("minute")
    is_consecutive = F.lag("minute").over(day_window) == F.col("minute") - 1
    log_return_pct = F.when(
        is_consecutive, 100 * (F.col("level") - F.lag("level").over(day_window))
    )
    return (
        per_minute.withColumn("change", log_return_pct)
        .groupBy(*keys)
        .agg(
            F.count("change").alias("minutes"),
            F.stddev_samp("change").alias("volatility_pct"),
            (F.max("fall") * 100).alias("max_drawdown_pct"),
        )
    )
