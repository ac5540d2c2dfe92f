"""Market analytics queries over the archived prices."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import candles, comovement, market, quality, risk
from tickloom.operators.ticks import filter_positive_ticks, filter_valid_ticks
from tickloom.sources.inputs import Inputs


def _read_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).table("ticks")


def summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's price change, low, high and latest volume over the full archive."""
    prices = filter_valid_ticks(_read_ticks(spark, data_dir), "price", "volume")
    return market.summary_metrics(prices.distinct())


def trailing_hour_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's price change, low and high over a trailing one-hour window."""
    return market.trailing_metrics(
        filter_valid_ticks(_read_ticks(spark, data_dir), "price")
    )


def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each symbol's ticks into OHLCV candles by minute, hour and day."""
    return candles.price_candles(
        filter_valid_ticks(_read_ticks(spark, data_dir), "close", "volume")
    )


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample prices to 500 time buckets for charting, preserving peaks and troughs."""
    return market.downsample(filter_valid_ticks(_read_ticks(spark, data_dir), "price"))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers among the listed symbols."""
    listings = Inputs(spark, data_dir).table("market_symbols")
    return market.top_movers(
        filter_valid_ticks(_read_ticks(spark, data_dir), "price"), listings
    )


def price_in_btc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all other symbols' closes to BTC using an as-of join to the BTCUSDT close."""
    return market.relative_prices(
        filter_positive_ticks(_read_ticks(spark, data_dir)), "BTCUSDT"
    )


def price_levels_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's distinct price count to detect stale or sparse feeds."""
    return market.price_levels(filter_valid_ticks(_read_ticks(spark, data_dir)))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed gaps longer than a minute, across which indicators mix stale and fresh prices."""
    return quality.feed_gaps(filter_valid_ticks(_read_ticks(spark, data_dir)))


def archive_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete and implausible archived ticks per symbol and day."""
    return quality.archive_quality(_read_ticks(spark, data_dir))


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate one-minute returns for each symbol pair with at least three overlapping minutes."""
    return comovement.return_correlation(
        filter_positive_ticks(_read_ticks(spark, data_dir))
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components formed by linking each symbol to its most correlated peer."""
    return comovement.comovement_groups(
        filter_positive_ticks(_read_ticks(spark, data_dir))
    )


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single-tick price spikes that revert immediately and distort the indicators."""
    return quality.price_spikes(filter_valid_ticks(_read_ticks(spark, data_dir)))


def daily_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility and maximum drawdown per symbol and day."""
    return risk.daily_volatility(filter_positive_ticks(_read_ticks(spark, data_dir)))
