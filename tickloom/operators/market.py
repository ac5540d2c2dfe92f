"""Figures and views over the price archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.aggregates import earliest, latest, price_metrics
from tickloom.functions.market import percent_change
from tickloom.functions.times import HOUR, add_seconds, time_bucket, utc_day
from tickloom.operators.blocks import BY_SYMBOL, split
from tickloom.operators.skew import lookup_join, top_k_per_group

# Sketches of 2**14 registers count distinct values to within about 1%.
_SKETCH_BITS = 14


def summary_metrics(ticks: DataFrame) -> DataFrame:
    """Compute the dashboard's metrics of each symbol. Copies of a tick must be gone already."""
    return ticks.groupBy("symbol").agg(
        F.count("*").alias("ticks"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        *price_metrics(),
    )


def trailing_metrics(ticks: DataFrame, seconds: int = HOUR) -> DataFrame:
    """Give each tick the count, extremes and change of price over the ``seconds`` up to it.

    A sliding range frame would cost its whole length for every row. Time is cut into slots of the
    frame's length instead, so that a frame is the end of one slot plus the start of the next (van
    Herk, 1992). Each tick is echoed one slot later. The ticks before a row in its slot and the
    echoes after it are then exactly its frame, and both are running aggregates.
    """
    twice = F.inline(
        F.array(
            F.struct(F.col("ts").alias("at"), F.lit(False).alias("echo")),
            F.struct(add_seconds("ts", seconds).alias("at"), F.lit(True).alias("echo")),
        )
    )
    rows = ticks.select("seq", "symbol", "price", twice)
    rows = rows.withColumn("slot", time_bucket("at", seconds))

    def part(name: str, included: str) -> dict:
        aggregates = {
            "ticks": (F.sum, "1"),
            "low": (F.min, "price"),
            "high": (F.max, "price"),
            "first": (F.min, "struct(at, seq, price)"),
        }
        return {
            f"{name}_{figure}": (function, F.expr(f"if({included}, {value}, NULL)"))
            for figure, (function, value) in aggregates.items()
        }

    first_price = F.nvl("old_first.price", "new_first.price")
    return (
        split(rows, ("symbol", "slot"), ("at", "echo", "seq"))
        .distinct()
        .running(part("new", "NOT echo"), backward=part("old", "echo"))
        .own_rows()
        .where("NOT echo")
        .select(
            "seq",
            "symbol",
            F.col("at").alias("ts"),
            "price",
            F.expr("new_ticks + nvl(old_ticks, 0)").alias("ticks"),
            F.least("old_low", "new_low").alias("lowest_price"),
            F.greatest("old_high", "new_high").alias("highest_price"),
            percent_change(first_price, "price").alias("price_change_pct"),
        )
    )


def relative_prices(ticks: DataFrame, base_symbol: str) -> DataFrame:
    """Divide every other symbol's close by that of ``base_symbol`` as last quoted at the time.

    This as-of join is a running maximum along one timeline of all ticks, base ticks first in a tie.
    """
    rows = ticks.withColumn("priced", F.col("symbol") != base_symbol)
    return (
        split(rows, keys=(), order=("ts", "priced", "seq"))
        .distinct()
        .running({"base": (F.max, F.expr("if(priced, NULL, struct(ts, seq, close))"))})
        .own_rows()
        .where("priced")
        .selectExpr(
            *ticks.columns,
            "base.ts AS base_ts",
            "base.close AS base_close",
            "try_divide(close, base.close) AS relative_price",
        )
    )


def downsample(ticks: DataFrame, width: int = 500) -> DataFrame:
    """Keep the first, last, lowest and highest tick of each of a chart's ``width`` columns.

    A line through these looks the same as one through all ticks (Jugel et al., "M4", 2014).
    """
    micros = F.unix_micros("ts").cast("decimal(19,0)")
    spans = ticks.groupBy("symbol").agg(
        F.unix_micros(F.min("ts")).alias("start"),
        F.unix_micros(F.max("ts")).alias("end"),
    )
    bucket = F.call_function(
        "div", (micros - F.col("start")) * width, F.expr("end - start + 1")
    )
    tick = F.struct("ts", "seq", "price")
    kept = F.array(
        F.min(tick),
        F.max(tick),
        F.min_by(tick, F.expr("struct(price, ts, seq)")),
        F.min_by(tick, F.expr("struct(-price, ts, seq)")),
    )
    return (
        lookup_join(ticks, spans, BY_SYMBOL)
        .groupBy("symbol", bucket.cast("int").alias("bucket"))
        .agg(F.array_distinct(kept).alias("kept"))
        .select("symbol", "bucket", F.inline("kept"))
        .select("seq", "symbol", "ts", "bucket", "price")
    )


def top_movers(ticks: DataFrame, listed: DataFrame, k: int = 10) -> DataFrame:
    """Rank each day's ``k`` biggest gainers and losers among the listed symbols."""
    movers = (
        ticks.groupBy("symbol", utc_day("ts").alias("day"))
        .agg(
            earliest("price").alias("first_price"), latest("price").alias("last_price")
        )
        .withColumn("price_change_pct", percent_change("first_price", "last_price"))
        .where("price_change_pct != 0")
        .withColumn("side", F.expr("if(price_change_pct > 0, 'gainer', 'loser')"))
        .join(listed, "symbol")
    )
    order = [F.round(F.abs("price_change_pct"), 9).desc(), F.col("symbol")]
    prices = ("first_price", "last_price", "price_change_pct")
    ranked = top_k_per_group(movers, ("day", "side"), order, k)
    return ranked.select("day", "side", "place", "symbol", "display_name", *prices)


def price_levels(ticks: DataFrame) -> DataFrame:
    """Estimate each symbol's number of different closes per day and, as period ``all``, overall."""
    daily = (
        ticks.select("seq", "symbol", utc_day("ts").alias("day"), "close")
        .distinct()
        .groupBy("symbol", "day")
        .agg(
            F.count("*").alias("ticks"),
            F.hll_sketch_agg(F.xxhash64("close"), _SKETCH_BITS).alias("sketch"),
        )
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        daily.withColumn("period", F.expr("explode(array(string(day), 'all'))"))
        .groupBy("symbol", "period")
        .agg(
            F.sum("ticks").alias("ticks"),
            F.least(estimate, F.sum("ticks")).alias("price_levels"),
        )
    )
