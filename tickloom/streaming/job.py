"""Base classes for streaming jobs: checkpoint and table layout, and the two trigger modes."""

import logging
from abc import ABC, abstractmethod
from collections import Counter
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.session import settings, ensure_parallelism
from tickloom.sources.tables import Table

_POLL_INTERVAL_SECONDS = 5
# Up to this many rows, shuffling a batch takes longer than processing it in a single task.
_SMALL_BATCH_THRESHOLD = 4096

_log = logging.getLogger(__name__)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``folder``.

    A new instance on the same folder resumes from the checkpoint. ``counts`` holds the counters
    accumulated by this instance only.
    """

    interval_seconds: float = 10

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.counts: Counter[str] = Counter()
        self.stream_settings: dict[str, object] = {}

    def start(
        self, stream: DataFrame, interval_seconds: float | None = None
    ) -> StreamingQuery:
        """Start and return a query that runs on a processing-time trigger until stopped."""
        seconds = (
            self.interval_seconds if interval_seconds is None else interval_seconds
        )
        return self._start(
            stream, processingTime=f"{round(seconds * 1000)} milliseconds"
        )

    def drain(self, stream: DataFrame) -> Self:
        """Process all currently available data, then stop."""
        self.watch(self._start(stream, availableNow=True))
        return self

    def watch(self, query: StreamingQuery) -> None:
        """Block until the query terminates, accumulating its observed metrics in ``counts``."""
        last_batch_id, terminated = -1, False
        while not terminated:
            terminated = query.awaitTermination(_POLL_INTERVAL_SECONDS)
            for progress in query.recentProgress:
                if progress.batchId > last_batch_id and progress.observedMetrics:
                    last_batch_id = progress.batchId
                    for metrics in progress.observedMetrics.values():
                        self.count(**metrics.asDict())

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the stream writer, leaving the trigger and checkpoint location unset."""

    def table(self, name: str, schema: str, **table_options: object) -> Table:
        """Open one of the job's tables."""
        return Table(self.spark, f"{self.folder}/{name}", schema, **table_options)

    def count(self, **increments: int) -> None:
        """Add the increments to ``counts`` and log them."""
        self.counts.update(increments)
        _log.info("%s counted %s", type(self).__name__, increments)

    def _start(
        self, stream: DataFrame, **trigger_options: str | bool
    ) -> StreamingQuery:
        writer = self.writer(stream).trigger(**trigger_options)
        # A query copies the session config at startup, so the overrides can be temporary.
        with settings(stream.sparkSession, self.stream_settings):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")


class TableJob(StreamJob):
    """A ``foreachBatch`` job that applies each micro-batch to its tables with batch operators.

    State lives in those tables rather than in Spark's state store, which assigns each key to a
    single task and evicts state by watermark. Skewed symbols can therefore be distributed as in any
    batch job, and rows are handled the same way no matter how late they arrive.
    """

    # Whether the current micro-batch is small. Affects query plans only, never results.
    small_batch = False

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.apply)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Partition a micro-batch according to its size, then process it."""
        repartitioned = ensure_parallelism(batch)
        self.small_batch = (
            repartitioned is not batch
            and batch.coalesce(1).limit(_SMALL_BATCH_THRESHOLD + 1).count()
            <= _SMALL_BATCH_THRESHOLD
        )
        self.process(batch.coalesce(1) if self.small_batch else repartitioned, batch_id)

    def share_out(self, df: DataFrame) -> DataFrame:
        """Coalesce to one partition if the current batch is small, else distribute across cores."""
        return df.coalesce(1) if self.small_batch else ensure_parallelism(df)

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. After a failure, Spark replays the last one with the same ID."""
