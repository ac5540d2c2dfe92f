"""Incremental daily indicator history that avoids recomputing earlier days."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, MICROS_PER_SECOND, to_epoch_day
from tickloom.operators.indicators import DEFAULT_WINDOWS, Windows
from tickloom.operators.live import TAILS_SCHEMA, continue_indicators, series_tails
from tickloom.operators.ticks import filter_valid_ticks
from tickloom.schemas import INDICATOR_FIELDS, build_columns_ddl
from tickloom.sources.files import ensure_window_sizes_match
from tickloom.sources.tables import Table


class IndicatorHistory:
    """Manages the day-partitioned ``indicators`` table and the per-run series state in ``tails``."""

    def __init__(
        self, spark: SparkSession, base_path: str, windows: Windows = DEFAULT_WINDOWS
    ):
        ensure_window_sizes_match(spark, base_path, windows)
        self.windows = windows
        schema = f"{TAILS_SCHEMA}, {build_columns_ddl(INDICATOR_FIELDS, 'double')}"
        self.indicators = Table(
            spark, f"{base_path}/indicators", schema, day_of="ts", in_series=True
        )
        self.tails = Table(
            spark, f"{base_path}/tails", f"{TAILS_SCHEMA}, run timestamp", day_of="run"
        )

    def advance_to(self, day: date | int, ticks: DataFrame) -> None:
        """Compute indicators for the days after the last run before ``day``, through ``day``.

        Only those days' ticks are read, and only their partitions are overwritten. After rerunning
        an earlier day, rerun the later days too, since they depend on its state.
        """
        day = to_epoch_day(day)
        last_run = [run_day for run_day in self.tails.days() if run_day < day][-1:]
        new_ticks = filter_valid_ticks(ticks).where(F.col("ts") <= _end_of_day(day))
        days_to_replace = [
            stored_day for stored_day in self.indicators.days() if stored_day <= day
        ]
        if last_run:
            days_to_replace = [
                stored_day for stored_day in days_to_replace if stored_day > last_run[0]
            ]
            new_ticks = new_ticks.where(F.col("ts") > _end_of_day(last_run[0]))
        tails = self.tails.read(last_run).drop("run", "day")

        indicators = self.indicators.replace(
            continue_indicators(new_ticks, tails, self.windows), days_to_replace
        )
        new_tails = series_tails(indicators, self.windows, tails)
        self.tails.replace(new_tails.withColumn("run", _end_of_day(day)), [day])


def _end_of_day(day: int) -> Column:
    """Return the last microsecond of an epoch day, clamped to the 64-bit timestamp range."""
    micros = (day + 1) * DAY * MICROS_PER_SECOND - 1
    return F.timestamp_micros(F.lit(max(-(2**63), min(micros, 2**63 - 1))))
