"""Pairwise return correlations and clustering of correlated symbols."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, MINUTE, time_bucket
from tickloom.operators.blocks import split
from tickloom.operators.candles import minute_closes
from tickloom.schemas import build_columns_ddl
from tickloom.session import materialize

_SIDE_MOMENTS = ("mean", "squares", "low", "high")
_MOMENTS = (
    *(f"{moment}_{side}" for side in "ab" for moment in _SIDE_MOMENTS),
    "products",
)
_PAIR_MOMENTS_SCHEMA = f"symbol_a string, symbol_b string, minutes bigint, {build_columns_ddl(_MOMENTS, 'double')}"


def minute_returns(closes: DataFrame) -> DataFrame:
    """Compute log returns from ``minute_closes`` where the previous minute also has a close."""
    bucketed = closes.withColumn("minute", time_bucket("minute_start", MINUTE))
    blocks = split(bucketed, order=("minute",), before=1)
    previous = {
        f"last_{name}": F.lag(name).over(blocks.window) for name in ("minute", "close")
    }
    adjacent = (
        blocks.with_columns(previous).own_rows().where("last_minute = minute - 1")
    )
    return adjacent.selectExpr(
        "symbol", "minute", "ln(close / last_close) AS log_return"
    )


def return_correlation(
    ticks: DataFrame, min_minutes: int = 3, symbols_per_tile: int = 256
) -> DataFrame:
    """Correlate the one-minute returns of each symbol pair over their common minutes.

    A self-join on the minute would produce one row per pair per minute, so symbols are hashed into
    tiles instead. Each task processes two tiles for one day as a bounded-size matrix and emits one
    row of moments per pair with common minutes. The daily moments are then merged exactly.
    """
    closes = materialize(minute_closes(ticks))
    num_symbols = closes.agg(F.approx_count_distinct("symbol")).first()[0]
    num_tiles = max(1, math.ceil(num_symbols / symbols_per_tile))
    daily_moments = (
        minute_returns(closes)
        .withColumn("tile", F.pmod(F.hash("symbol"), num_tiles))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1))))
        .groupBy(
            F.floor(F.col("minute") / (DAY // MINUTE)).alias("day"),
            F.least("tile", "other").alias("low_tile"),
            F.greatest("tile", "other").alias("high_tile"),
        )
        .applyInArrow(_pair_moments, _PAIR_MOMENTS_SCHEMA)
    )
    by_pair = Window.partitionBy("symbol_a", "symbol_b")
    offsets = {
        f"offset_{side}": F.col(f"mean_{side}")
        - F.sum(F.col("minutes") * F.col(f"mean_{side}")).over(by_pair)
        / F.sum("minutes").over(by_pair)
        for side in "ab"
    }
    pearson = F.expr(
        "try_divide(sum(products + minutes * offset_a * offset_b), "
        "sqrt(sum(squares_a + minutes * offset_a * offset_a)) "
        "* sqrt(sum(squares_b + minutes * offset_b * offset_b)))"
    )
    both_vary = F.expr("min(low_a) < max(high_a) AND min(low_b) < max(high_b)")
    correlation = F.when(
        both_vary, F.greatest(F.least(pearson, F.lit(1.0)), F.lit(-1.0))
    )
    return (
        daily_moments.withColumns(offsets)
        .groupBy("symbol_a", "symbol_b")
        .agg(F.sum("minutes").alias("minutes"), correlation.alias("correlation"))
        .where(F.col("minutes") >= min_minutes)
    )


def _pair_moments(rows: pa.Table) -> pa.Table:
    """Compute centred moments for each symbol pair across two tiles, or within a single tile."""
    codes, symbols = rows["symbol"].to_pandas().factorize(sort=True)
    _, minute_indices = np.unique(rows["minute"].to_numpy(), return_inverse=True)
    returns = np.full((len(symbols), minute_indices.max() + 1), np.nan)
    returns[codes, minute_indices] = rows["log_return"].to_numpy()
    tile, other_tile = np.zeros((2, len(symbols)))
    tile[codes], other_tile[codes] = rows["tile"].to_numpy(), rows["other"].to_numpy()

    present = np.isfinite(returns).astype(float)
    counts = np.triu(present @ present.T, 1) * (other_tile[:, None] == tile)
    codes_a, codes_b = np.nonzero(counts)
    moments = [np.empty((len(_MOMENTS), 0))]
    for code_a in np.unique(codes_a):
        valid_minutes = np.flatnonzero(present[code_a])
        b = returns[np.ix_(counts[code_a] > 0, valid_minutes)]
        a = np.where(np.isnan(b), np.nan, returns[code_a, valid_minutes])
        (a, *moments_a), (b, *moments_b) = _centre_rows(a), _centre_rows(b)
        moments.append(np.stack([*moments_a, *moments_b, np.sum(a * b, axis=1)]))
    names = pa.array(symbols, pa.string())
    pairs = [
        names.take(codes_a),
        names.take(codes_b),
        counts[codes_a, codes_b].astype(np.int64),
    ]
    return pa.table(
        [*pairs, *np.hstack(moments)], ["symbol_a", "symbol_b", "minutes", *_MOMENTS]
    )


def _centre_rows(values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the mean-centred rows, with NaNs set to 0, and each row's ``_SIDE_MOMENTS``."""
    mean = np.nanmean(values, axis=1)
    deviations = np.where(np.isnan(values), 0.0, values - mean[:, None])
    extremes = np.fmin.reduce(values, axis=1), np.fmax.reduce(values, axis=1)
    return deviations, mean, np.sum(deviations**2, axis=1), *extremes


def comovement_groups(
    ticks: DataFrame, min_minutes: int = 10, min_correlation: float = 0.5
) -> DataFrame:
    """Link each symbol to its most correlated partner and find the connected components."""
    partners = (
        return_correlation(ticks, min_minutes)
        .withColumn("strength", F.round("correlation", 6))
        .where(F.col("strength") >= min_correlation)
        .selectExpr(
            "strength",
            "explode(map(symbol_a, symbol_b, symbol_b, symbol_a)) AS (symbol, partner)",
        )
        .groupBy("symbol")
        .agg(F.expr("min_by(partner, struct(-strength, partner))").alias("partner"))
    )
    return assign_partner_groups(
        ticks.select("symbol").distinct().join(partners, "symbol", "left")
    )


def assign_partner_groups(edges: DataFrame) -> DataFrame:
    """Add ``group_symbol`` and ``group_size`` to edges from ``symbol`` to its best ``partner``.

    Correlation is symmetric, so following best partners always ends at a mutual pair. The smaller
    symbol of that pair is the group's root. Pointer jumping reaches it in O(log n) iterations,
    where n is the length of the longest chain.
    """
    edges = materialize(edges)
    partner_edges = edges.selectExpr("symbol AS partner", "partner AS chosen_back")
    members = edges.join(partner_edges, "partner", "left").selectExpr(
        "symbol",
        "partner",
        "if(chosen_back = symbol, least(symbol, partner), nvl(partner, symbol)) AS root",
    )
    while True:
        pointers = members.selectExpr("symbol AS root", "root AS further")
        members = materialize(
            members.join(pointers, "root").selectExpr(
                "symbol", "partner", "further AS root", "further != root AS moved"
            )
        )
        if members.where("moved").isEmpty():
            break
    groups = members.groupBy("root").agg(
        F.min("symbol").alias("group_symbol"), F.count("*").alias("group_size")
    )
    grouped = members.join(groups, "root")
    return grouped.select("symbol", "partner", "group_symbol", "group_size")
