"""Technical indicator queries over the archived ticks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, time_bucket
from tickloom.jobs.backfills import backfill_indicators
from tickloom.jobs.history import IndicatorHistory
from tickloom.operators import indicators
from tickloom.operators.candles import minute_closes
from tickloom.operators.ticks import filter_valid_ticks
from tickloom.schemas import INDICATOR_FIELDS
from tickloom.session import new_scratch_path, materialize
from tickloom.sources.inputs import Inputs

_TICK = ("seq", "symbol", "ts", "close")


def _read_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_ticks(Inputs(spark, data_dir).table("ticks"))


def price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's row number in its series and its change in close, split into gain and loss."""
    return indicators.price_moves(_read_closes(spark, data_dir))


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean and standard deviation of volume over each tick and the preceding 200."""
    ticks = filter_valid_ticks(
        Inputs(spark, data_dir).table("ticks"), "close", "volume"
    )
    return indicators.rolling_stats(ticks.drop("close"), window=200, value="volume")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's Relative Strength Index and the underlying average gain and loss."""
    df = indicators.rsi(_read_closes(spark, data_dir))
    return df.select(*_TICK, "avg_gain", "avg_loss", "rs", "rsi")


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's moving average and the bands two standard deviations above and below it."""
    df = indicators.bollinger_bands(_read_closes(spark, data_dir))
    return df.select(*_TICK, "stddev", "bb_mid", "bb_high", "bb_low")


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-tick exponential moving averages over each symbol's full history."""
    return indicators.ema(_read_closes(spark, data_dir))


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's MACD line, signal line and histogram."""
    return indicators.macd(_read_closes(spark, data_dir))


def technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's RSI, Bollinger Bands and MACD in one pass, without writing them to storage."""
    df = indicators.technical_indicators(_read_closes(spark, data_dir))
    return df.select(*_TICK, *INDICATOR_FIELDS)


def indicators_single_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RSI, Bollinger Bands and MACD over all ticks, without partitioning by symbol."""
    df = indicators.technical_indicators(_read_closes(spark, data_dir), keys=())
    return df.select(*_TICK, *INDICATOR_FIELDS)


def minute_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RSI, Bollinger Bands and MACD on one-minute closes, independent of the polling rate."""
    closes = materialize(minute_closes(_read_closes(spark, data_dir)))
    df = indicators.technical_indicators(closes, order=("minute_start",))
    return df.select(*closes.columns, *INDICATOR_FIELDS)


def indicator_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill indicators for the full archive and return the output table."""
    ticks = Inputs(spark, data_dir).table("ticks")
    return backfill_indicators(
        ticks, new_scratch_path(spark, "indicator-backfill")
    ).rows


def indicator_daily_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the indicator history for earlier days, then incrementally load and return the last day."""
    ticks = Inputs(spark, data_dir).table("ticks")
    history = IndicatorHistory(spark, new_scratch_path(spark, "indicator-history"))
    latest_day = filter_valid_ticks(ticks).agg(time_bucket(F.max("ts"), DAY)).first()[0]
    run_days = [] if latest_day is None else [latest_day - 1, latest_day]
    for day in run_days:
        history.advance_to(day, ticks)
    return history.indicators.read(run_days[-1:]).select(
        *_TICK, "tick_number", *INDICATOR_FIELDS
    )
