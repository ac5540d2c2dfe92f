"""Join and ranking operators that handle data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.session import materialize

# Session config key for the maximum broadcast size, in bytes.
MAX_BROADCAST_BYTES = "spark.tickloom.maxBroadcastBytes"
# Session config key for the row count at or below which a join key is never salted.
MAX_UNSPLIT_ROWS = "spark.tickloom.maxUnsplitRows"

_SALT_BUCKETS = 1024


def fits_broadcast(df: DataFrame, size_bytes: int | None) -> bool:
    """Return whether ``df``, measured at ``size_bytes``, is within the broadcast threshold."""
    return (size_bytes or 0) <= int(
        df.sparkSession.conf.get(MAX_BROADCAST_BYTES, str(64 * 2**20))
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` to a lookup table that has one row per join key.

    The lookup table is materialized and its size estimated. If it is small enough it is broadcast,
    which avoids shuffling ``df``. Otherwise both sides are shuffled, using ``salted_join`` if
    ``salt_by`` is given.
    """
    lookup = materialize(lookup)
    size_bytes = lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    if fits_broadcast(lookup, size_bytes):
        return df.join(F.broadcast(lookup), list(on), how)
    right = lookup.hint("merge")
    return (
        salted_join(df, right, on, salt_by, how)
        if salt_by
        else df.join(right, list(on), how)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join two DataFrames, salting the hot keys of ``left`` to distribute them across tasks.

    ``right`` can be any size but should have few rows per key.

    Adaptive query execution cannot split a skewed key if ``right`` is aggregated by that key, or if
    the next step groups by it. Here the target bucket size is the row count of ``left`` divided by
    1,024, or by the number of shuffle partitions if greater, and a key gets one salt per bucket it
    needs. Hot keys therefore never outnumber buckets, which bounds both the broadcast size and the
    replication of ``right``.

    ``salt_by`` names columns that distinguish rows within a key; hashing them keeps the salt
    deterministic across task retries. ``how`` must be an inner join or any left join type. Pass
    precomputed per-key ``counts``, with a ``count`` column, to avoid recomputing them.
    """
    conf = left.sparkSession.conf
    counts = left.groupBy(*on).count() if counts is None else counts
    total_rows, max_key_rows = counts.agg(
        F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))
    ).first()
    num_buckets = max(_SALT_BUCKETS, int(conf.get("spark.sql.shuffle.partitions")))
    bucket_size = max(total_rows / num_buckets, int(conf.get(MAX_UNSPLIT_ROWS, "1024")))
    if max_key_rows <= bucket_size:
        return left.join(right, list(on), how)
    join_key = F.struct(*on).alias("_key")
    salts_needed = F.ceil(F.col("count") / bucket_size).alias("_salts")
    hot_keys = F.broadcast(
        materialize(counts.select(join_key, salts_needed).where("_salts > 1"))
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.select("*", join_key).join(hot_keys, "_key", "left")
        return with_salt_counts.withColumn("_salt", salt).drop("_key", "_salts")

    num_salts = F.coalesce("_salts", F.lit(1))
    salted_left = add_salt(left, F.pmod(F.xxhash64(*salt_by), num_salts))
    replicated_right = add_salt(right, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_left.join(replicated_right, [*on, "_salt"], how).drop("_salt")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark pushes a small ``row_number`` limit below the shuffle, so each map task emits at most
    ``k`` rows per group. For a larger ``k``, a salted first pass serves the same purpose.
    """

    def take_top_k(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return candidates.withColumn("place", rank).where(F.col("place") <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_k(df, *keys, F.pmod(F.xxhash64(*df.columns), _SALT_BUCKETS))
    return take_top_k(df, *keys)
