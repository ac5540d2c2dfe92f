"""Technical indicators over ordered series: RSI, Bollinger Bands, EMA and MACD.

The definitions differ from the textbook ones in four ways:

* A window of size n covers a tick and the n before it, and fewer at the start of a series.
* RSI uses simple moving averages, and is null rather than 100 when its frame contains no loss.
* An EMA of size n equals the input value for the first n ticks and starts smoothing from there.
* The MACD signal is a simple moving average.

Functions that take ticks expect finite values, as returned by ``filter_valid_ticks``, and count
duplicate ticks once. ``keys=()`` treats all ticks as one series.

On their own, RSI and the bands use window functions and stay in the JVM. MACD needs an Arrow scan,
so when it is requested, it is cheaper to compute the other frames in that same scan.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.aggregates import TIME_ORDER
from tickloom.functions.arrays import series_diff, rolling_mean, rolling_moments
from tickloom.functions.market import gain, loss
from tickloom.operators.blocks import BY_SYMBOL, Blocks, split
from tickloom.operators.scans import ROW, Frame, scan

# Distance of the Bollinger Bands from their mean, in standard deviations.
BAND_WIDTH = 2


def validate_window_sizes(*sizes: int) -> None:
    """Raise ``ValueError`` if any window size is not a positive integer."""
    for size in sizes:
        if not isinstance(size, int) or size < 1:
            raise ValueError(
                f"a window size must be a positive whole number, not {size!r}"
            )


@dataclass(frozen=True)
class Windows:
    """Window sizes for RSI, Bollinger Bands and MACD (short EMA, long EMA and signal)."""

    rsi: int = 14
    bollinger: int = 20
    short: int = 12
    long: int = 26
    signal: int = 9

    def __post_init__(self) -> None:
        validate_window_sizes(*astuple(self))

    @property
    def lookback(self) -> int:
        """The number of preceding ticks required to resume a series."""
        return max(self.rsi + 1, self.bollinger, self.short, self.long, self.signal)


DEFAULT_WINDOWS = Windows()


def compute_rsi(avg_gain: str, avg_loss: str) -> Column:
    """Return the RSI: gains as a percentage of gains plus losses, or null if there is no loss."""
    gains, losses = F.col(avg_gain), F.col(avg_loss)
    return F.when(losses > 0, gains / (gains + losses) * 100)


def compute_bands(mean: str, stddev: str) -> dict[str, Column]:
    """Return ``bb_high`` and ``bb_low`` around a mean."""
    middle = F.col(mean)
    offset = F.col(stddev) * BAND_WIDTH
    return {"bb_high": middle + offset, "bb_low": middle - offset}


def add_price_changes(blocks: Blocks, value: str = "close") -> Blocks:
    """Add ``price_change``, ``gain`` and ``loss``; looks one row back."""
    change = F.col(value) - F.lag(value).over(blocks.window)
    return blocks.with_columns({"price_change": change}).with_columns(
        {"gain": gain("price_change"), "loss": loss("price_change")}
    )


def add_rsi(blocks: Blocks, window: int = Windows.rsi, value: str = "close") -> Blocks:
    """Add price changes, ``avg_gain``, ``avg_loss``, ``rs`` and ``rsi``.

    Looks ``window + 1`` rows back.
    """
    frame = blocks.frame(window)
    means = {f"avg_{name}": F.avg(name).over(frame) for name in ("gain", "loss")}
    ratios = {"rs": F.try_divide(*means), "rsi": compute_rsi(*means)}
    return add_price_changes(blocks, value).with_columns(means).with_columns(ratios)


def add_bands(
    blocks: Blocks, window: int = Windows.bollinger, value: str = "close"
) -> Blocks:
    """Add ``bb_mid``, ``stddev``, ``bb_high`` and ``bb_low``; looks ``window`` rows back."""
    frame = blocks.frame(window)
    moments = {
        "bb_mid": F.avg(value).over(frame),
        "stddev": F.stddev_samp(value).over(frame),
    }
    return blocks.with_columns(moments).with_columns(compute_bands(*moments))


def gain_loss_frame(value: str, window: int, avg_gain: str, avg_loss: str) -> Frame:
    """Build a scan frame for the rolling mean gain and loss."""

    def compute(arrays):
        change = series_diff(arrays[value], arrays[ROW])
        return rolling_mean(np.maximum([change, -change], 0.0), arrays[ROW], window)

    return Frame((avg_gain, avg_loss), window + 1, compute)


def moments_frame(value: str, window: int, count: str, mean: str, stddev: str) -> Frame:
    """Build a scan frame for the rolling count, mean and sample standard deviation."""

    def compute(arrays):
        return rolling_moments(arrays[value], arrays[ROW], window)

    return Frame((count, mean, stddev), window, compute)


def add_macd(
    blocks: Blocks,
    windows: Windows = DEFAULT_WINDOWS,
    value: str = "close",
    frames: Sequence[Frame] = (),
    **options: bool,
) -> Blocks:
    """Add both EMAs, the three MACD columns and any extra frames in one scan; see ``scan``."""
    signal = windows.signal

    def compute(arrays):
        macd_line = arrays["ema_short"] - arrays["ema_long"]
        return macd_line, rolling_mean(macd_line, arrays[ROW], signal)

    ema_windows = {"ema_short": windows.short, "ema_long": windows.long}
    frames = [Frame(("macd", "macd_signal"), signal, compute), *frames]
    scanned = scan(blocks, value, ema_windows, frames, **options)
    return scanned.with_columns({"macd_hist": F.expr("macd - macd_signal")})


def add_indicators(
    blocks: Blocks,
    windows: Windows = DEFAULT_WINDOWS,
    value: str = "close",
    **options: bool,
) -> Blocks:
    """Add RSI, Bollinger Bands and MACD in one scan; looks ``windows.lookback`` rows back."""
    frames = [
        gain_loss_frame(value, windows.rsi, "_gain", "_loss"),
        moments_frame(value, windows.bollinger, "_count", "bb_mid", "_stddev"),
    ]
    return (
        add_macd(blocks, windows, value, frames, **options)
        .with_columns(
            {"rsi": compute_rsi("_gain", "_loss"), **compute_bands("bb_mid", "_stddev")}
        )
        .drop("_gain", "_loss", "_count", "_stddev")
    )


def price_moves(
    ticks: DataFrame, value: str = "close", keys: Sequence[str] = BY_SYMBOL
) -> DataFrame:
    """Number the ticks of each series and split each change into ``gain`` and ``loss``."""
    blocks = split(ticks, keys, before=1).distinct().numbered("tick_number")
    return add_price_changes(blocks, value).own_rows()


def rolling_stats(
    ticks: DataFrame, window: int, value: str = "close", keys: Sequence[str] = BY_SYMBOL
) -> DataFrame:
    """Add the rolling count, mean and sample standard deviation, ignoring nulls."""
    validate_window_sizes(window)
    frame = moments_frame(
        value, window, "value_count", "rolling_mean", "rolling_stddev"
    )
    moments = scan(split(ticks, keys, before=window), value, {}, [frame]).own_rows()
    return moments.withColumn("value_count", F.col("value_count").cast("bigint"))


def rsi(
    ticks: DataFrame,
    window: int = Windows.rsi,
    value: str = "close",
    keys: Sequence[str] = BY_SYMBOL,
) -> DataFrame:
    """Add the Relative Strength Index and its intermediate columns."""
    validate_window_sizes(window)
    return add_rsi(
        split(ticks, keys, before=window + 1).distinct(), window, value
    ).own_rows()


def bollinger_bands(
    ticks: DataFrame,
    window: int = Windows.bollinger,
    value: str = "close",
    keys: Sequence[str] = BY_SYMBOL,
) -> DataFrame:
    """Add the moving average and the bands two sample standard deviations above and below it."""
    validate_window_sizes(window)
    return add_bands(
        split(ticks, keys, before=window).distinct(), window, value
    ).own_rows()


def ema(
    ticks: DataFrame,
    windows: Sequence[int] = (Windows.short, Windows.long),
    value: str = "close",
    keys: Sequence[str] = BY_SYMBOL,
) -> DataFrame:
    """Add an exponential moving average ``ema_<n>`` for each window size n."""
    validate_window_sizes(*windows)
    ema_windows = {f"ema_{window}": window for window in windows}
    return scan(split(ticks, keys, before=max(windows)), value, ema_windows).own_rows()


def macd(
    ticks: DataFrame,
    short: int = Windows.short,
    long: int = Windows.long,
    signal: int = Windows.signal,
    value: str = "close",
    keys: Sequence[str] = BY_SYMBOL,
) -> DataFrame:
    """Add the short and long EMAs and the MACD line, signal and histogram."""
    windows = Windows(short=short, long=long, signal=signal)
    blocks = split(ticks, keys, before=max(short, long, signal))
    return add_macd(blocks, windows, value).own_rows()


def technical_indicators(
    ticks: DataFrame,
    windows: Windows = DEFAULT_WINDOWS,
    value: str = "close",
    keys: Sequence[str] = BY_SYMBOL,
    order: Sequence[str] = TIME_ORDER,
) -> DataFrame:
    """Add RSI, Bollinger Bands and MACD with its two EMAs in a single pass."""
    return add_indicators(
        split(ticks, keys, order, windows.lookback), windows, value
    ).own_rows()
