"""Trading signals derived from technical indicators, and analyses of their performance."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.aggregates import quantiles
from tickloom.functions.market import band_side, percent_change, rsi_zone
from tickloom.functions.times import seconds_between
from tickloom.operators.blocks import BY_SYMBOL, Blocks, split
from tickloom.operators.indicators import (
    DEFAULT_WINDOWS,
    Windows,
    add_bands,
    add_indicators,
    add_macd,
    add_rsi,
    compute_bands,
    validate_window_sizes,
    moments_frame,
    gain_loss_frame,
    rsi,
    compute_rsi,
)
from tickloom.operators.scans import ROW, Frame, scan
from tickloom.session import materialize

IN_EXTREME_ZONE = "zone IN ('overbought', 'oversold')"


def add_zones(blocks: Blocks, window: int = Windows.rsi) -> Blocks:
    """Add the RSI, its ``zone`` and an ``enters`` flag marking zone changes.

    Requires a lookback of ``window + 2`` rows.
    """
    zone_changed = ~F.col("zone").eqNullSafe(F.lag("zone").over(blocks.window))
    with_zone = add_rsi(blocks, window).with_columns({"zone": rsi_zone("rsi")})
    return with_zone.with_columns({"enters": zone_changed})


def rsi_zone_episodes(ticks: DataFrame, window: int = Windows.rsi) -> DataFrame:
    """Return one row for each run of consecutive overbought or oversold ticks per symbol."""
    extreme_rsi = F.expr("if(zone = 'overbought', max(rsi), min(rsi))")
    return (
        add_zones(split(ticks, before=window + 2).distinct(), window)
        .where(IN_EXTREME_ZONE, "rsi", "zone", "enters")
        .running(
            {"entry": (F.max, F.expr("if(enters, struct(ts, seq), NULL)"))}, pinned=True
        )
        .own_rows()
        .groupBy(F.col("entry.seq").alias("start_seq"), "symbol", "zone")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("ticks"),
            extreme_rsi.alias("extreme_rsi"),
        )
    )


def macd_crossovers(ticks: DataFrame, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Find the ticks where MACD crosses its signal line.

    Ticks where the two lines are within a small tolerance get side 0, so numerical noise cannot
    trigger a crossover. The scan keeps only ticks whose side is nonzero and differs from the
    previous tick's. Such a candidate is a crossover if the previous candidate, however far back,
    was on the opposite side.
    """

    def detect_side_changes(arrays):
        diff = arrays["macd"] - arrays["macd_signal"]
        side = np.sign(diff) * (np.abs(diff) > 1e-7 * np.abs(arrays["close"]))
        return [np.where((arrays[ROW] > 1) & (side == np.roll(side, 1)), 0.0, side)]

    frames = [Frame(["side"], windows.signal + 1, detect_side_changes)]
    blocks = add_macd(split(ticks, before=windows.lookback + 1), windows, frames=frames)
    candidates = blocks.where(
        "side != 0", "close", "side", "macd", "macd_signal"
    ).own_rows()
    blocks = blocks.regroup(candidates, BY_SYMBOL, before=1)
    direction = "if(side > 0, 'bullish', 'bearish') AS direction"
    return (
        blocks.with_columns({"previous": F.lag("side").over(blocks.window)})
        .own_rows()
        .where("side != previous")
        .selectExpr("seq", "symbol", "ts", "close", direction, "macd", "macd_signal")
    )


def crossover_trades(crossovers: DataFrame, fee_pct: float = 0.1) -> DataFrame:
    """Backtest buying at each bullish crossover and selling at the next crossover, per symbol.

    Trades fill at the crossover's close, which must be positive. Open positions are excluded.
    Returns are net of ``fee_pct`` on both entry and exit. ``total_return_pct`` is the compounded
    return across all trades.
    """
    blocks = split(
        materialize(crossovers.select("seq", "symbol", "ts", "close", "direction")),
        after=1,
    )
    exit_cols = {
        f"sale_{name}": F.lead(name).over(blocks.window) for name in ("close", "ts")
    }
    trades = (
        blocks.with_columns(exit_cols)
        .own_rows()
        .where("direction = 'bullish'")
        .dropna()
    )
    growth_factor = F.col("sale_close") / F.col("close") * (1 - fee_pct / 100) ** 2
    return_pct = (growth_factor - 1) * 100
    return trades.groupBy("symbol").agg(
        F.count("*").alias("trades"),
        F.count_if(return_pct > 0).alias("wins"),
        (F.expm1(F.sum(F.log(growth_factor))) * 100).alias("total_return_pct"),
        F.avg(return_pct).alias("mean_return_pct"),
        F.min(return_pct).alias("worst_return_pct"),
        F.avg(seconds_between("ts", "sale_ts")).alias("mean_held_seconds"),
    )


def bollinger_breakouts(ticks: DataFrame, window: int = Windows.bollinger) -> DataFrame:
    """Find the first tick of each run of closes above or below the Bollinger Bands."""
    blocks = add_bands(split(ticks, before=window + 1).distinct(), window)
    return (
        blocks.with_columns({"side": band_side("close", "bb_low", "bb_high")})
        .with_columns({"previous": F.lag("side").over(blocks.window)})
        .own_rows()
        .where("side IS NOT NULL AND side IS DISTINCT FROM previous")
        .select("seq", "symbol", "ts", "close", "side", "bb_mid", "bb_high", "bb_low")
    )


def rsi_zone_outcomes(
    ticks: DataFrame, horizons: Sequence[int] = (1, 10, 100), window: int = Windows.rsi
) -> DataFrame:
    """Aggregate forward returns by symbol, RSI zone and horizon (in ticks)."""
    validate_window_sizes(window, *horizons)
    blocks = add_rsi(
        split(ticks, before=window + 1, after=max(horizons)).distinct(), window
    )
    future_closes = {
        f"later_{n}": F.lead("close", n).over(blocks.window) for n in horizons
    }
    unpivoted = F.inline(
        F.array(*(F.expr(f"struct({n} horizon, later_{n} later)") for n in horizons))
    )
    return (
        blocks.with_columns(future_closes)
        .own_rows()
        .where("rsi IS NOT NULL")
        .select("symbol", rsi_zone("rsi").alias("zone"), "close", unpivoted)
        .where("later IS NOT NULL")
        .groupBy("symbol", "zone", "horizon")
        .agg(
            F.count("*").alias("cases"),
            F.expr("count_if(later > close)").alias("rises"),
            F.expr("count_if(later < close)").alias("falls"),
            F.avg(percent_change("close", "later")).alias("mean_return_pct"),
        )
    )


def rsi_levels(ticks: DataFrame, window: int = Windows.rsi) -> DataFrame:
    """Estimate the 5th, 50th and 95th RSI percentiles for each symbol."""
    rsi_by_symbol = rsi(ticks, window).where("rsi IS NOT NULL").groupBy("symbol")
    percentiles = quantiles("rsi", p05=0.05, p50=0.5, p95=0.95)
    return rsi_by_symbol.agg(F.count("*").alias("readings"), *percentiles)


def window_sweep(
    ticks: DataFrame, sizes: Sequence[int] = (9, 14, 20, 50, 200)
) -> DataFrame:
    """Count RSI and Bollinger Band signals for each window size in a single scan."""
    validate_window_sizes(*sizes)
    frames = [gain_loss_frame("close", n, f"gain_{n}", f"loss_{n}") for n in sizes]
    frames += [
        moments_frame("close", n, f"count_{n}", f"mean_{n}", f"stddev_{n}")
        for n in sizes
    ]
    ema_windows = {f"ema_{n}": n for n in sizes}

    def build_summary(n: int) -> Column:
        zone = rsi_zone(compute_rsi(f"gain_{n}", f"loss_{n}"))
        bands = compute_bands(f"mean_{n}", f"stddev_{n}")
        side = band_side("close", bands["bb_low"], bands["bb_high"])
        return F.struct(
            F.lit(n).alias("window_size"),
            F.count("*").alias("ticks"),
            *(
                F.count_if(zone == name).alias(name)
                for name in ("overbought", "oversold")
            ),
            *(
                F.count_if(side == name).alias(f"{name}_band")
                for name in ("above", "below")
            ),
            F.expr(f"max(if(is_last, ema_{n}, NULL))").alias("last_ema"),
        )

    blocks = split(ticks, before=max(sizes) + 1, after=1).distinct()
    return (
        scan(
            blocks.with_columns({"is_last": blocks.among_last(1)}),
            "close",
            ema_windows,
            frames,
        )
        .own_rows()
        .groupBy("symbol")
        .agg(F.array(*map(build_summary, sizes)).alias("summaries"))
        .select("symbol", F.inline("summaries"))
    )


def screener(
    ticks: DataFrame, listings: DataFrame, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Return the latest indicators and their age for every symbol that has ticks or is listed."""
    output_cols = ("ts", "close", "rsi", "bb_high", "bb_low", "macd", "macd_hist")
    blocks = split(ticks, before=windows.lookback, after=1).distinct()
    latest = materialize(
        add_indicators(blocks.wanting(blocks.among_last(1)), windows).own_rows()
    )
    return latest.join(
        listings.withColumn("listed", F.lit(True)), "symbol", "full"
    ).select(
        "symbol",
        F.col("listed").isNotNull().alias("listed"),
        "display_name",
        *output_cols[:3],
        rsi_zone("rsi").alias("zone"),
        *output_cols[3:],
        seconds_between("ts", latest.agg(F.max("ts")).scalar()).alias("age_seconds"),
    )
