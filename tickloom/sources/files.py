"""File utilities for any filesystem that Spark is configured to use."""

import uuid
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

_MAX_BYTES_PER_BATCH = 16 * 2**30


def read_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or folder."""
    return spark.read.schema(schema).parquet(path)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    any_order: bool = False,
) -> DataFrame:
    """Read a Parquet file or folder as a stream, oldest files first.

    Rows may be out of order across files, so by default a backlog is read as one micro-batch. Jobs
    that do not depend on row order can set ``any_order`` to split the backlog by size, so that a
    failure only loses the progress of the current micro-batch.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif any_order:
        reader = reader.option("maxBytesPerTrigger", _MAX_BYTES_PER_BATCH)
    if Folder(spark, path).is_file():
        # The file source rejects a single-file path, but accepts a glob pattern that matches it.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def write_files_if_absent(df: DataFrame, path: str, name: str) -> None:
    """Atomically write rows to a streaming source folder, unless ``name`` already exists."""
    folder = Folder(df.sparkSession, path)
    temp_name = f"_draft-{uuid.uuid4().hex}"
    if not folder.matching(name):
        df.write.parquet(f"{path}/{temp_name}")
        if not folder.rename(temp_name, name):
            raise OSError(f"could not add {name} to {path}")


class Folder:
    """Lists a folder and manages small text files in it. Names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path_of = lambda name: hadoop_path(f"{path}/{name}")
        self._storage = hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._jvm = spark._jvm

    def is_file(self) -> bool:
        """Return whether the path is a single file rather than a folder."""
        return self._storage.isFile(self._path_of("."))

    def matching(self, pattern: str) -> list[str]:
        """List the names that match a glob pattern, in sorted order."""
        return [_get_relative_path(status, pattern) for status in self._glob(pattern)]

    def last(self, pattern: str) -> str | None:
        """Return the last name that matches a glob pattern, or None if nothing matches."""
        statuses = self._glob(pattern)
        return _get_relative_path(statuses[-1], pattern) if statuses else None

    def holds_rows(self, name: str) -> bool:
        """Return whether a Parquet folder has rows. An empty write produces one empty file."""
        files = self._glob(f"{name}/*.parquet")
        if len(files) != 1:
            return len(files) > 1
        reader_cls = self._jvm.org.apache.parquet.hadoop.ParquetFileReader
        with closing(
            reader_cls.open(self._storage.getConf(), files[0].getPath())
        ) as reader:
            return reader.getRecordCount() > 0

    def count_rows(self, name: str) -> int:
        """Count rows from the Parquet footers. Intended for folders with few files."""
        reader_cls = self._jvm.org.apache.parquet.hadoop.ParquetFileReader
        row_count = 0
        for file in self._glob(f"{name}/*.parquet"):
            with closing(
                reader_cls.open(self._storage.getConf(), file.getPath())
            ) as reader:
                row_count += reader.getRecordCount()
        return row_count

    def read_text(self, name: str) -> str:
        """Return the contents of a text file."""
        with closing(self._storage.open(self._path_of(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create a text file. Return False if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        with closing(self._storage.create(self._path_of(temp_name), False)) as stream:
            stream.write(text.encode())
        return self.rename(temp_name, name)

    def rename(self, src: str, dst: str) -> bool:
        """Rename a file or folder. Return False if the destination already exists."""
        target = self._path_of(dst)
        return not self._storage.exists(target) and self._storage.rename(
            self._path_of(src), target
        )

    def create(self) -> None:
        """Create the folder if it is missing, so that a stream can start before data arrives."""
        self._storage.mkdirs(self._path_of("."))

    def _glob(self, pattern: str) -> Sequence:
        return self._storage.globStatus(self._path_of(pattern)) or ()


def ensure_window_sizes_match(spark: SparkSession, path: str, windows: object) -> None:
    """Record a state folder's window sizes on first use, and raise if they later differ."""
    folder, name = Folder(spark, path), "windows.txt"
    if not folder.matching(name):
        folder.create_text(name, repr(windows))
    if (stored := folder.read_text(name)) != repr(windows):
        raise ValueError(
            f"the series in {path} were begun with other window sizes: {stored}"
        )


def _get_relative_path(status, pattern: str) -> str:
    depth = pattern.count("/") + 1
    return "/".join(status.getPath().toString().split("/")[-depth:])
