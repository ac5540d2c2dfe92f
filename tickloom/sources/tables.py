"""Parquet result tables with atomic writes.

Overwriting Parquet in place loses data if a job fails mid-write. Instead, every write goes to a new
folder, and then a small commit file lists the folders that make up the table::

    <table>/write=w3f2a.../day=2024-03-16/part-....parquet
    <table>/_commits/000000000/007.json

Nothing is overwritten or deleted, so a job can read the table that it is rewriting.
``unused_folders`` lists the folders that a retention job may remove.

A table supports one writer at a time and any number of readers. Stop a stream before another job
repairs or compacts its tables. The filesystem must support atomic renames, as HDFS and local disks
do.
"""

import dataclasses
import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.functions.times import DAY, to_epoch_day, time_bucket, utc_day
from tickloom.session import create_empty_df, materialize
from tickloom.sources.files import Folder, read_files

# Days since the epoch; None is the partition for null timestamps. Dates are also accepted.
Day = int | None
Days = Collection[Day | date]
Merge = Callable[[DataFrame], DataFrame]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FOLDERS_PER_COMPACTION = 8
# Level of a fully compacted partition, high enough that later appends do not compact it again.
_COMPACTED = 9


@dataclasses.dataclass(frozen=True)
class _Commit:
    schema: str
    day_of: str | None
    number: int = 0
    rewrites: int = 0
    folders: Sequence[str] = ()
    batch_id: int = -1
    batch_folders: Sequence[str] = ()

    def followed_by(
        self, written: list[str], replaced: set[str] | None, batch_id: int | None
    ) -> "_Commit":
        retained = [folder for folder in self.folders if folder not in (replaced or ())]
        batch = (
            {} if batch_id is None else {"batch_id": batch_id, "batch_folders": written}
        )
        rewrites = self.rewrites + (replaced is not None)
        return dataclasses.replace(
            self,
            number=self.number + 1,
            rewrites=rewrites,
            folders=retained + written,
            **batch,
        )


class Table:
    """A snapshot of a table at the time it was opened, plus the writes made through this instance.

    ``day_of`` names a timestamp column whose UTC date becomes the partition column ``day``. Rows
    are shuffled by day before writing, unless ``in_series`` indicates that they are in series
    order, so each task already holds few days. If ``schema`` is omitted, the schema and
    partitioning come from the latest commit.

    With ``merge``, the table stores partial aggregates, such as partial sums. They are appended
    incrementally and combined by that function on read and during compaction.

    A write with a streaming ``batch_id`` is idempotent, so a replayed micro-batch is applied only
    once. Concurrent appends from another instance are preserved; a rewrite fails if another rewrite
    was committed first.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        day_of: str | None = None,
        in_series: bool = False,
        merge: Merge | None = None,
    ):
        self._merge = merge
        self.spark = spark
        self.path = path.rstrip("/")
        self.in_series = in_series
        self._files = Folder(spark, self.path)
        self._declared = {"schema": schema, "day_of": day_of} if schema else {}
        self._commit = self._last_commit()
        self.day_of = self._commit.day_of
        day_column = ", day date" if self.day_of else ""
        self.schema = StructType.fromDDL(self._commit.schema + day_column)

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit, even an empty one."""
        return self._commit.number > 0

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._commit.number

    @property
    def last_batch(self) -> int:
        """The ID of the last committed micro-batch, or -1 if there is none."""
        return self._commit.batch_id

    def days(self) -> list[int]:
        """List the non-null day partitions, oldest first."""
        return sorted(set(map(_parse_partition_day, self._commit.folders)) - {None})

    def days_of(self, rows: DataFrame) -> list[Day]:
        """List the day partitions that ``rows`` would be written to."""
        return [
            day
            for (day,) in rows.select(time_bucket(self.day_of, DAY))
            .distinct()
            .collect()
        ]

    def days_changed_since(self, version: int) -> list[int]:
        """List the days changed since a version, oldest first, or all days if it is not found."""
        commit_path = _get_commit_path(version)
        old_folders = ()
        if version > 0 and self._files.matching(commit_path):
            old_folders = json.loads(self._files.read_text(commit_path))["folders"]
        return sorted(
            set(map(_parse_partition_day, {*old_folders} ^ {*self._commit.folders}))
            - {None}
        )

    def holds_batch(self, batch_id: int | None) -> bool:
        """Return whether a micro-batch has already been committed."""
        if batch_id is not None and batch_id < self._commit.batch_id:
            raise RuntimeError(
                f"{self.path} is ahead of the stream, whose checkpoint was lost"
            )
        return batch_id == self._commit.batch_id

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the table, or only the given day partitions. A table with no commits is empty."""
        return self._read(self._folders(days))

    def read_last_batch(self) -> DataFrame:
        """Read the rows written by the last micro-batch."""
        return self._read(self._commit.batch_folders)

    def count_last_batch(self) -> int:
        """Count the rows written by the last micro-batch, using only Parquet metadata."""
        return sum(map(self._files.count_rows, self._commit.batch_folders))

    def append(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append rows and return them as stored."""
        appended = self._store(
            self._merge(rows) if self._merge else rows, None, batch_id
        )
        self.gather()
        return appended

    def replace(
        self, rows: DataFrame, days: Days | None = None, batch_id: int | None = None
    ) -> DataFrame:
        """Overwrite the table, or only the given day partitions, and return the rows as stored."""
        return self._store(rows, set(self._folders(days)), batch_id)

    def prepare_replace(self, rows: DataFrame, batch_id: int) -> Callable[[], None]:
        """Stage a full overwrite and return a function that commits it."""
        if self.holds_batch(batch_id):
            return lambda: None
        written = self._write(self._shaped(rows), 0)
        return partial(self._commit_write, written, set(self._commit.folders), batch_id)

    def fold(
        self, updates: DataFrame, merge: Merge, batch_id: int | None = None
    ) -> None:
        """Rewrite the affected partitions by applying ``merge`` to their rows and the updates."""
        if not self.holds_batch(batch_id):
            updates, days = self._with_days(updates)
            existing = self.read(days).select(*updates.columns)
            self.replace(merge(existing.unionByName(updates)), days, batch_id)

    def upsert(self, updates: DataFrame, keys: Sequence[str]) -> None:
        """Upsert rows by ``keys``, matching only within the day partitions of the updates."""
        updates, days = self._with_days(updates)
        unchanged = (
            self.read(days).select(*updates.columns).join(updates, list(keys), "anti")
        )
        self.replace(unchanged.unionByName(updates), days)

    def gather(self) -> None:
        """Run tiered compaction, merging a day's folders once eight are at the same level.

        This keeps both the folder count and the write amplification logarithmic in the number of
        appends.
        """
        folders_by_day_and_level = defaultdict(list)
        for folder in self._commit.folders:
            folders_by_day_and_level[
                _parse_partition_day(folder), folder.count("g")
            ].append(folder)
        for (_, level), folders in folders_by_day_and_level.items():
            if len(folders) >= _FOLDERS_PER_COMPACTION:
                self._rewrite(folders, level + 1)

    def compact(self, days: Days | None = None) -> None:
        """Compact the small files left by repeated appends into a few large ones."""
        if folders := self._folders(days):
            self._rewrite(folders, _COMPACTED)

    def merge_parts(self) -> None:
        """Compact the day partitions that span multiple folders."""
        folder_counts = Counter(map(_parse_partition_day, self._commit.folders))
        self.compact([day for day, count in folder_counts.items() if count > 1])

    def unused_folders(self) -> list[str]:
        """List the folders that were replaced or have not been committed."""
        used = {*self._commit.folders, *self._commit.batch_folders}
        return [
            f"{self.path}/{folder}"
            for folder in self._list("write=*")
            if folder not in used
        ]

    def _rewrite(self, folders: Sequence[str], level: int) -> None:
        rows = self._read(folders).hint("rebalance", *(["day"] if self.day_of else []))
        self._store(rows, set(folders), None, level)

    def _with_days(self, updates: DataFrame) -> tuple[DataFrame, list[Day] | None]:
        if not (self.day_of and self._commit.folders):
            return updates, None
        updates = materialize(updates)
        return updates, self.days_of(updates)

    def _folders(self, days: Days | None) -> Sequence[str]:
        if days is None:
            return self._commit.folders
        epoch_days = {None if day is None else to_epoch_day(day) for day in days}
        return [
            folder
            for folder in self._commit.folders
            if _parse_partition_day(folder) in epoch_days
        ]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        rows = reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).drop(
            "write"
        )
        if self._merge and len(folders) > len(set(map(_parse_partition_day, folders))):
            return self._shaped(self._merge(rows))
        return rows

    def _shaped(self, rows: DataFrame) -> DataFrame:
        with_day = rows.withColumn("day", utc_day(self.day_of)) if self.day_of else rows
        return with_day.to(self.schema)

    def _store(
        self,
        rows: DataFrame,
        replaced: set[str] | None,
        batch_id: int | None,
        level: int = 0,
    ) -> DataFrame:
        if self.holds_batch(batch_id):
            return self.read_last_batch()
        written = self._write(self._shaped(rows), level)
        self._commit_write(written, replaced, batch_id)
        return self._read(written)

    def _commit_write(
        self, written: list[str], replaced: set[str] | None, batch_id: int | None
    ) -> None:
        latest = self._commit
        while not self._publish(
            commit := latest.followed_by(written, replaced, batch_id)
        ):
            previous, latest = latest, self._last_commit()
            has_rewrite_conflict = (
                replaced is not None and latest.rewrites > previous.rewrites
            )
            if (
                has_rewrite_conflict
                or latest.batch_id == batch_id
                or latest == previous
            ):
                raise RuntimeError(
                    f"another job has written to {self.path} since it was opened"
                )
        self._commit = commit

    def _write(self, rows: DataFrame, level: int) -> list[str]:
        """Write rows and return the non-empty folders, named with one "g" per compaction level."""
        name = f"write=w{'g' * level}{uuid.uuid4().hex}"
        if self.day_of:
            rows = rows if self.in_series else rows.hint("rebalance", "day")
            rows.write.parquet(f"{self.path}/{name}", partitionBy="day")
            return self._list(name)
        rows.write.parquet(f"{self.path}/{name}")
        return [name] if self._files.holds_rows(name) else []

    def _list(self, pattern: str) -> list[str]:
        return self._files.matching(f"{pattern}/day=*" if self.day_of else pattern)

    def _last_commit(self) -> _Commit:
        commit_folders = reversed(self._files.matching("_commits/*"))
        latest_per_folder = (
            self._files.last(f"{folder}/*.json") for folder in commit_folders
        )
        latest_path = next(filter(None, latest_per_folder), None)
        if latest_path is None and not self._declared:
            raise FileNotFoundError(f"there is no table at {self.path}")
        metadata = json.loads(self._files.read_text(latest_path)) if latest_path else {}
        return _Commit(**metadata | self._declared)

    def _publish(self, commit: _Commit) -> bool:
        commit_json = json.dumps(dataclasses.asdict(commit))
        return self._files.create_text(_get_commit_path(commit.number), commit_json)


def read_table_or_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a result table with the given schema, falling back to plain Parquet files."""
    try:
        return Table(spark, path).read().to(StructType.fromDDL(schema))
    except FileNotFoundError:
        return read_files(spark, path, schema)


def _get_commit_path(version: int) -> str:
    return f"_commits/{version // 1000:09}/{version % 1000:03}.json"


def _parse_partition_day(folder: str) -> Day:
    partition_value = folder.partition("/day=")[2]
    return (
        None
        if partition_value in ("", _NULL_PARTITION)
        else to_epoch_day(partition_value)
    )
