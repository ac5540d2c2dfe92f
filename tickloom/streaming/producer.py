"""Publish the price feed to the tick topic, and rekey that into a multi-partition topic."""

import itertools
import math
import threading
from collections import Counter
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickloom.operators.blocks import split
from tickloom.operators.messages import (
    MESSAGE_KEY,
    decode_messages,
    encode_quotes,
    outcome_counts,
    read_responses,
)
from tickloom.schemas import TICKER_RESPONSES
from tickloom.session import cached, materialize, materialize_with_metrics
from tickloom.sources.http import Endpoint, fetch_quotes, log_failures
from tickloom.sources.tables import Table
from tickloom.sources.topics import Topic
from tickloom.streaming.job import StreamJob, TableJob

# request_id = poll_round * _IDS_PER_POLL + the symbol's position in the sorted symbol list.
_IDS_PER_POLL = 2**24


class Publisher(StreamJob):
    """Publishes a stream of feed responses as tick messages and counts responses by outcome."""

    interval_seconds = 1

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topic: Topic,
        key: str | None = MESSAGE_KEY,
    ):
        super().__init__(spark, folder)
        self.topic, self.key = topic, key

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        responses = read_responses(stream).observe("responses", *outcome_counts())
        return self.topic.publisher(encode_quotes(responses, self.key))


class Poller:
    """Polls the feed for every symbol's quote and publishes the ticks, pausing between polls.

    Each poll is a Spark job that distributes its requests across the executors. Every response is
    written to the ``log`` table, a write-ahead log, before it is published. Its ``request_id``,
    which increases by round and then by symbol, is the message's sequence number. A new poller on
    the same log republishes the last poll in case it was lost, then continues with the next round.

    If ``symbols`` has a ``poll_round`` column, it acts as a schedule: each row is requested only in
    its round, and polling ends after the final round. Each poll covers ``rounds_per_poll`` rounds
    with no pause between them.
    """

    def __init__(
        self,
        symbols: DataFrame,
        feed: Endpoint,
        topic: Topic,
        log_path: str,
        key: str | None = MESSAGE_KEY,
        pause_seconds: float = 1,
        rounds_per_poll: int = 1,
    ):
        self.feed, self.topic, self.key = feed, topic, key
        self.pause_seconds = pause_seconds
        self.rounds_per_poll = rounds_per_poll
        self.log = Table(
            symbols.sparkSession, log_path, f"{TICKER_RESPONSES}, poll_round bigint"
        )
        self.counts: Counter[str] = Counter()
        self._stopped = threading.Event()
        distinct_symbols = materialize(symbols.select("symbol").dropna().distinct())
        positions = (
            split(distinct_symbols, keys=(), order=("symbol",))
            .numbered("place")
            .own_rows()
        )
        indexed_symbols = symbols.join(positions, "symbol")
        if "poll_round" in symbols.columns:
            self._symbols, metrics = materialize_with_metrics(
                indexed_symbols, F.max("poll_round").alias("final")
            )
            self._final_round = metrics["final"] or 0
        else:
            self._symbols = materialize(indexed_symbols)
            self._final_round = math.inf

    @property
    def rounds_done(self) -> int:
        """The last logged round number, or 0 if nothing has been logged."""
        return max(self.log.last_batch, 0)

    def resume(self) -> None:
        """Republish the last logged poll, in case the poller stopped before publishing it."""
        self._publish(read_responses(self.log.read_last_batch()))

    def run(self, max_polls: int | None = None) -> None:
        """Poll until ``stop`` is called, the schedule ends, or ``max_polls`` is reached."""
        self.resume()
        for poll_count in itertools.count():
            if poll_count == max_polls or self.rounds_done >= self._final_round:
                return
            if self._stopped.wait(self.pause_seconds if poll_count else 0):
                return
            self.poll()

    def stop(self) -> None:
        """Signal ``run`` to return once the in-flight poll has been published."""
        self._stopped.set()

    def poll(self) -> None:
        """Run the next poll, log all responses and publish the valid ones."""
        first_round = self.rounds_done + 1
        last_round = min(self.rounds_done + self.rounds_per_poll, self._final_round)
        if self.log.holds_batch(last_round):
            self.resume()
            return
        if "poll_round" in self._symbols.columns:
            scheduled = self._symbols.where(
                F.col("poll_round").between(first_round, last_round)
            )
        else:
            scheduled = self._symbols.withColumn(
                "poll_round",
                F.explode(F.sequence(F.lit(first_round), F.lit(last_round))),
            )
        request_id = F.col("poll_round").cast("bigint") * _IDS_PER_POLL + F.col("place")
        requests = scheduled.withColumn("request_id", request_id)
        raw_responses = fetch_quotes(
            requests, self.feed, keep=("request_id", "poll_round"), lazy=True
        )
        parsed = read_responses(raw_responses.drop("url", "ok"))
        responses, counts = materialize_with_metrics(parsed, *outcome_counts())
        log_failures(self.feed, counts["refused"] + counts["unanswered"])
        # Capture the current time once so the log and the topic get the same timestamp.
        now = F.lit(datetime.now(timezone.utc))
        timestamped = responses.withColumn("fetched_at", F.nvl("fetched_at", now))
        self.log.append(timestamped, batch_id=last_round)
        self._publish(timestamped)
        self.counts.update(counts, polls=1)

    def _publish(self, responses: DataFrame) -> None:
        self.topic.publish_batch(
            encode_quotes(responses, self.key).hint("rebalance"), self.rounds_done
        )


class Rekeyer(TableJob):
    """Republishes every message of an ordered topic to a multi-partition topic, keyed by symbol.

    This lets consumers scale out while preserving per-symbol ordering. Values pass through
    unchanged, even if malformed. The partition is the key's CRC-32 modulo ``partitions``, or 0 if
    the symbol is null. ``sent`` tracks message counts per partition to keep offsets contiguous.
    """

    def __init__(
        self, spark: SparkSession, folder: str, topic: Topic, partitions: int = 8
    ):
        super().__init__(spark, folder)
        if partitions < 1:
            raise ValueError(f"a topic needs at least one partition, not {partitions}")
        self.topic, self.partitions = topic, partitions
        self.sent = self.table("sent", "msg_partition int, messages bigint")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        def sum_by_partition(counts: DataFrame) -> DataFrame:
            return counts.groupBy("msg_partition").agg(
                F.sum("messages").alias("messages")
            )

        if self.sent.holds_batch(batch_id):
            return
        partition_expr = (
            f"int(nvl(crc32(symbol) % {self.partitions}, 0)) AS msg_partition"
        )
        rekeyed = decode_messages(batch, ()).selectExpr(
            "seq", "symbol AS msg_key", "msg_value", partition_expr
        )
        with cached(rekeyed) as messages:
            numbered = (
                split(messages, ("msg_partition",), ("seq",))
                .numbered("place")
                .own_rows()
            )
            numbered = numbered.join(
                F.broadcast(self.sent.read()), "msg_partition", "left"
            )
            offset = F.expr("nvl(messages, 0) + place - 1").alias("msg_offset")
            self.topic.publish_batch(
                numbered.select(*messages.columns, offset), batch_id
            )
            self.sent.fold(
                messages.selectExpr("msg_partition", "1L AS messages"),
                sum_by_partition,
                batch_id,
            )
