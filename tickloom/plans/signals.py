"""Trading signals derived from technical indicators on archived ticks."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import signals
from tickloom.operators.ticks import filter_positive_ticks, filter_valid_ticks
from tickloom.sources.inputs import Inputs


def _read_close_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_ticks(Inputs(spark, data_dir).table("ticks"))


def rsi_zone_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous periods in which each symbol was overbought or oversold."""
    return signals.rsi_zone_episodes(_read_close_series(spark, data_dir))


def macd_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks where MACD crossed its signal line, labeled bullish or bearish."""
    return signals.macd_crossovers(_read_close_series(spark, data_dir))


def macd_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest buying at each bullish MACD crossover and selling at the next bearish one."""
    ticks_df = filter_positive_ticks(Inputs(spark, data_dir).table("ticks"))
    return signals.crossover_trades(signals.macd_crossovers(ticks_df))


def bollinger_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks where the close price broke out of the Bollinger Bands."""
    return signals.bollinger_breakouts(_read_close_series(spark, data_dir))


def rsi_zone_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize forward returns over 1, 10 and 100 ticks per symbol and RSI zone."""
    return signals.rsi_zone_outcomes(
        filter_positive_ticks(Inputs(spark, data_dir).table("ticks"))
    )


def rsi_levels_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate low, middle and high RSI levels per symbol to compare with the 30/70 thresholds."""
    return signals.rsi_levels(_read_close_series(spark, data_dir))


def indicator_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count RSI and Bollinger Band signals per symbol for five window sizes."""
    return signals.window_sweep(_read_close_series(spark, data_dir))


def indicator_screener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest indicators for each symbol, including listed symbols with no ticks."""
    listed_symbols_df = Inputs(spark, data_dir).table("market_symbols")
    return signals.screener(_read_close_series(spark, data_dir), listed_symbols_df)
