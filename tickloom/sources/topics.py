"""The tick topic, backed by Kafka or by a folder of Parquet files.

Both are read with the ``schemas.TICK_MESSAGES`` schema. Both accept messages as rows of
``msg_key``, ``msg_value`` and ``seq``, the producer's sequence number. A producer that sets
``msg_partition`` must also provide the message's expected ``msg_offset`` in that partition.
"""

import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickloom.schemas import TICK_MESSAGES
from tickloom.session import new_scratch_path, materialize, ensure_parallelism
from tickloom.sources.files import Folder, write_files_if_absent, stream_files

_KAFKA_COLUMNS = {
    "offset": "msg_offset",
    "key": "msg_key",
    "value": "msg_value",
    "topic": "topic",
    "partition": "msg_partition",
    "timestamp": "msg_time",
    "timestampType": "msg_time_type",
}
_LOG_APPEND_TIME = 1
_MESSAGES_PER_OFFSET_RANGE = 2**21


def from_kafka(records: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to match the tick message schema."""
    return records.select(*_KAFKA_COLUMNS).toDF(*_KAFKA_COLUMNS.values())


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to Spark's Kafka sink schema, with the sequence number as a header."""
    return messages.selectExpr(
        "binary(msg_key) AS key",
        "binary(msg_value) AS value",
        "array(struct('seq' AS key, binary(string(seq)) AS value)) AS headers",
        *(
            ["msg_partition AS partition"]
            if "msg_partition" in messages.columns
            else []
        ),
    )


def in_sending_order(
    messages: DataFrame, range_messages: int = _MESSAGES_PER_OFFSET_RANGE
) -> Iterator[DataFrame]:
    """Yield consecutive ``seq`` ranges, each partitioned by key and sorted within partitions.

    A broker assigns offsets in arrival order, so messages with the same key or explicit partition
    cannot be sent concurrently. They are still prepared in parallel, and no task handles more than
    one range.
    """
    spark = messages.sparkSession
    path = new_scratch_path(messages.sparkSession, "outgoing")
    partition_col = (
        "msg_partition" if "msg_partition" in messages.columns else "msg_key"
    )
    num_ranges = -(-messages.count() // range_messages)
    chunks = [messages]
    if num_ranges > 1:
        partitioned = messages.repartitionByRange(num_ranges, "seq")
        partitioned = partitioned.withColumn(
            "range", F.format_string("%09d", F.spark_partition_id())
        )
        partitioned.write.parquet(path, partitionBy="range")
        names = Folder(spark, path).matching("range=*")
        chunks = (
            spark.read.schema(messages.schema).parquet(f"{path}/{name}")
            for name in names
        )
    for chunk in chunks:
        yield chunk.repartition(partition_col).sortWithinPartitions("seq")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package on the cluster.

    Series are ordered by offset, so each symbol must stay in one partition. Either a constant
    message key or keying by symbol guarantees this.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the messages currently in the topic."""
        return from_kafka(
            spark.read.load(format="kafka", **self._options(subscribe=self.name))
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic, by default from the earliest offset and in bounded micro-batches."""
        options = self._options(
            subscribe=self.name,
            startingOffsets="earliest",
            maxOffsetsPerTrigger="100000000",
        )
        return from_kafka(spark.readStream.load(format="kafka", **options))

    def publish(self, messages: DataFrame) -> None:
        """Publish messages in their existing order within each Spark partition."""
        to_kafka(messages).write.save(format="kafka", **self._options(topic=self.name))

    def publish_in_order(self, messages: DataFrame) -> None:
        """Publish messages one range at a time, so that each key's offsets follow ``seq``."""
        for chunk in in_sending_order(messages):
            self.publish(chunk)

    def publish_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Publish a micro-batch with per-key ordering and at-least-once delivery."""
        self.publish_in_order(messages)

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer with per-key ordering and at-least-once delivery."""
        return messages.writeStream.foreachBatch(
            lambda batch, batch_id: self.publish_batch(materialize(batch), batch_id)
        )

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


@dataclass(frozen=True)
class FolderTopic:
    """A folder-backed topic that uses the producer's sequence number as the default offset.

    Use either batch writes or a single ``publisher``: Spark ignores other files in a streaming
    sink's folder. Set ``files_per_batch`` only if newer files contain higher offsets.
    """

    path: str
    name: str = "market_ticks"
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the messages currently in the topic."""
        return self.read_as_sent(spark).drop("seq")

    def read_as_sent(self, spark: SparkSession) -> DataFrame:
        """Read the current messages, including the producer's sequence numbers."""
        reader = spark.read.schema(f"{TICK_MESSAGES}, seq bigint")
        return ensure_parallelism(reader.parquet(self.path, recursiveFileLookup=True))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from its earliest message."""
        return stream_files(spark, self.path, TICK_MESSAGES, self.files_per_batch)

    def publish(self, messages: DataFrame) -> None:
        """Publish a batch of messages."""
        self._stamped(messages).write.parquet(self.path, mode="append")

    def publish_in_order(self, messages: DataFrame) -> None:
        """Write messages and their offsets in parallel, then publish them atomically.

        Files only need to be written sequentially if the topic is read with ``files_per_batch``.
        """
        if self.files_per_batch is None:
            # A plain Parquet reader only discovers subfolders that are named like partitions.
            write_files_if_absent(
                self._stamped(messages), self.path, f"sent={uuid.uuid4()}"
            )
        else:
            for chunk in in_sending_order(messages):
                self.publish(chunk)

    def publish_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Publish a micro-batch atomically and exactly once."""
        write_files_if_absent(
            self._stamped(messages), self.path, f"batch-{batch_id:012}"
        )

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes each message exactly once."""
        return (
            self._stamped(messages)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def _stamped(self, messages: DataFrame) -> DataFrame:
        if "msg_partition" not in messages.columns:
            messages = messages.withColumns(
                {"msg_partition": F.lit(0), "msg_offset": F.col("seq")}
            )
        return messages.withColumn("topic", F.lit(self.name)).selectExpr(
            "seq",
            "msg_offset",
            "binary(msg_key) AS msg_key",
            "binary(msg_value) AS msg_value",
            "topic",
            "msg_partition",
            "current_timestamp() AS msg_time",
            f"{_LOG_APPEND_TIME} AS msg_time_type",
        )


Topic = KafkaTopic | FolderTopic


def open_topic(address: str) -> Topic:
    """Open ``kafka://servers/name?option=value`` as a Kafka topic and anything else as a folder."""
    url = urlsplit(address)
    if url.scheme == "kafka":
        return KafkaTopic(url.netloc, url.path.lstrip("/"), dict(parse_qsl(url.query)))
    return FolderTopic(address)
