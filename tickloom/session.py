"""Spark session utilities and shared storage for intermediate data."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def session_builder(app_name: str = "tickloom") -> SparkSession.Builder:
    """Return a session builder tuned for these jobs. The settings do not affect results."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        # Recording a call site for every expression doubles micro-batch planning time.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # With artifact isolation, each stream recompiles its code and starts new Python workers.
        .config("spark.sql.artifact.isolation.enabled", "false")
        # Concurrent streams exceed the default 100 entries and would evict each other's classes.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tickloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return named numeric aggregates computed in the same pass."""
    # An ``Observation`` would leave the session unserializable, which breaks fitted ML models.
    observed_df = rows.observe("totals", *aggregates)
    materialized_df = materialize(observed_df)
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply("totals")
    return materialized_df, json.loads(metrics.json())


def stored(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but write compressed Parquet so reads benefit from column pruning.

    Reading it back also resets the size statistics. In a loop, join size estimates would otherwise
    grow with each iteration until query planning stalls.
    """
    path = new_scratch_path(rows.sparkSession, "stored")
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for several actions. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ensure_parallelism(rows: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition input to the default parallelism, skipping the shuffle if it is already met.

    A streaming DataFrame does not expose its partition count, so pass a batch read of the same
    files as ``like`` to use that count instead.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = (rows if like is None else like).rdd.getNumPartitions()
    return rows if num_partitions >= parallelism else rows.repartition(parallelism)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(F.lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .limit(0)
    )
