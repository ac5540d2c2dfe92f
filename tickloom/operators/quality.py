"""Data quality reports for the feed, the topic and the archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import MICROS_PER_SECOND, MINUTE, seconds_between, utc_day
from tickloom.operators.blocks import split
from tickloom.operators.live import mark_late
from tickloom.operators.messages import (
    OUTCOMES,
    outcome_counts,
    read_responses,
    topic_ticks,
)
from tickloom.operators.ticks import nullify_non_finite
from tickloom.schemas import QUOTE_FIELDS
from tickloom.session import materialize

_QUALITY_CHECKS = {
    "incomplete": " OR ".join(f"{name} IS NULL" for name in QUOTE_FIELDS),
    "not_positive": "close <= 0",
    "price_unlike_close": "price != close",
    "outside_day_range": "close < low OR close > high",
}


def fetch_health(responses: DataFrame) -> DataFrame:
    """Count requests by outcome and find the longest run of failures, per symbol and day.

    Consecutive failures are grouped by the running count of good responses (gaps and islands).
    """
    keys = ("symbol", "day")
    order = ("fetched_at", "request_id")
    outcomes = read_responses(responses).withColumn("day", utc_day("fetched_at"))
    runs = (
        split(materialize(outcomes.select(*keys, *order, "outcome")), keys, order)
        .running({"run": (F.sum, F.expr("int(outcome = 'good')"))})
        .own_rows()
        .groupBy(*keys, "run")
        .agg(F.count("*").alias("requests"), *outcome_counts())
    )
    return runs.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("requests", *OUTCOMES)),
        F.expr("100 * sum(requests - good) / sum(requests)").alias("failure_pct"),
        F.expr("max(requests - good)").alias("longest_failure_run"),
    )


def topic_audit(messages: DataFrame) -> DataFrame:
    """Count each symbol's late and duplicate ticks, and measure their event-to-broker lag."""
    lag_micros = F.unix_micros("msg_time") - F.unix_micros("ts")
    tick_stats = (
        mark_late(split(materialize(topic_ticks(messages)), order=("seq",)))
        .own_rows()
        .groupBy("symbol", "ts", *QUOTE_FIELDS)
        .agg(
            F.count("*").alias("messages"),
            F.count_if("late").alias("late"),
            F.sum(lag_micros.cast("decimal(19,0)")).alias("total_lag"),
            F.max(lag_micros).alias("max_lag"),
        )
    )
    mean_lag_micros = F.sum("total_lag").cast("double") / F.sum("messages")
    return tick_stats.groupBy("symbol").agg(
        F.sum("messages").alias("messages"),
        F.sum("late").alias("late"),
        F.expr("sum(messages - 1)").alias("resent"),
        (mean_lag_micros / MICROS_PER_SECOND).alias("mean_lag_seconds"),
        (F.max("max_lag") / MICROS_PER_SECOND).alias("max_lag_seconds"),
    )


def feed_gaps(ticks: DataFrame, threshold_seconds: float = MINUTE) -> DataFrame:
    """Return the gaps longer than ``threshold_seconds``, with the closes on either side."""
    blocks = split(ticks, before=1).distinct()
    lag_columns = {
        "gap_start": F.lag("ts").over(blocks.window),
        "close_before": F.lag("close").over(blocks.window),
    }
    gaps = (
        blocks.with_columns(lag_columns)
        .own_rows()
        .select(
            "symbol",
            "gap_start",
            F.col("ts").alias("gap_end"),
            seconds_between("gap_start", "ts").alias("gap_seconds"),
            "close_before",
            F.col("close").alias("close_after"),
        )
    )
    return gaps.where(F.col("gap_seconds") > threshold_seconds)


def archive_quality(ticks: DataFrame) -> DataFrame:
    """Count the archive's duplicates and the ticks failing each quality check, per symbol and day.

    Ticks with no symbol or timestamp are counted under a null key. A tick can fail several checks.
    """
    checks = {name: F.expr(check) for name, check in _QUALITY_CHECKS.items()}
    deduplicated = (
        nullify_non_finite(ticks, *QUOTE_FIELDS)
        .withColumns({"day": utc_day("ts"), **checks})
        .groupBy("seq", "symbol", "day", *checks)
        .count()
    )
    return deduplicated.groupBy("symbol", "day").agg(
        F.count("*").alias("ticks"),
        F.expr("sum(count - 1)").alias("copies"),
        *(F.count_if(name).alias(name) for name in checks),
    )


def price_spikes(
    ticks: DataFrame,
    min_jump: float = 0.003,
    drift_factor: float = 4,
    max_gap_seconds: float = MINUTE,
) -> DataFrame:
    """Detect single-tick price spikes where both neighbours are within ``max_gap_seconds``.

    The jump is the smaller absolute difference from the two neighbouring closes. It must exceed
    both ``min_jump`` as a fraction of the previous close and ``drift_factor`` times the difference
    between the neighbours, beyond a floating-point tolerance. A level shift, or a close that lasts
    for two ticks, is therefore not a spike.
    """
    blocks = split(ticks, before=1, after=1).distinct()
    neighbour_columns = {
        f"{name}_{suffix}": window_func(name).over(blocks.window)
        for name in ("close", "ts")
        for suffix, window_func in (("before", F.lag), ("after", F.lead))
    }
    close = F.col("close")
    prev_close = F.col("close_before")
    next_close = F.col("close_after")
    gap = F.greatest(
        seconds_between("ts_before", "ts"), seconds_between("ts", "ts_after")
    )
    jump = F.least(F.abs(close - prev_close), F.abs(close - next_close))
    threshold = F.greatest(
        min_jump * prev_close, drift_factor * F.abs(next_close - prev_close)
    )
    candidates = blocks.with_columns(neighbour_columns).own_rows()
    return candidates.where(
        (gap <= max_gap_seconds)
        & (prev_close > 0)
        & (next_close > 0)
        & (jump - threshold > 1e-9 * prev_close)
    ).select(
        *ticks.columns,
        prev_close,
        next_close,
        (jump / prev_close * 100).alias("jump_pct"),
        F.when(close > prev_close, "up").otherwise("down").alias("direction"),
    )
