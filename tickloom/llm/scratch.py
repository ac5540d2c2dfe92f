"""Materialization of intermediate tables, with eager cleanup of shuffle and scratch files."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tickloom.session import new_scratch_path, settings

# Without this setting, shuffle files remain on disk until their plan is garbage collected.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize_sequentially(*pieces: DataFrame) -> DataFrame:
    """Materialize the union of ``pieces``, keeping shuffle files for only one piece at a time."""
    return _write_and_reload(pieces, new_scratch_path(pieces[0].sparkSession, "stored"))


@contextmanager
def stored_for_now(*pieces: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize_sequentially``, but use a temporary directory that is deleted on exit."""
    spark = pieces[0].sparkSession
    scratch_dir = new_scratch_path(spark, "scratch")
    try:
        yield _write_and_reload(pieces, scratch_dir)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _write_and_reload(pieces: Iterable[DataFrame], output_dir: str) -> DataFrame:
    for df in pieces:
        with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            df.write.parquet(output_dir, mode="append", compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(output_dir)
