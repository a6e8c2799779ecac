"""Message topics backed by Kafka or by a file system.

Outgoing messages have ``topic`` and ``value`` columns and no key; any other column is sent as a
header. Incoming messages have ``message_id``, ``partition_no``, ``arrived_at`` and a binary
``payload``.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namepulse.sources.location import StoragePath
from namepulse.sources.tables import create_file_stream_reader

# Prepended to the topic name to form the observed metric for a stream's read position.
POSITION_METRIC_PREFIX = "position in "


class Broker(Protocol):
    def read(self, topic: str) -> DataFrame:
        """Read all retained messages."""

    def read_stream(self, topic: str, since: datetime | None = None) -> DataFrame:
        """Stream messages starting from the earliest retained one, or from ``since`` if given.

        Messages that expired before they could be read are skipped.
        """

    def publish(self, messages: DataFrame, batch: str | None = None) -> None:
        """Send each message to its topic. ``batch`` identifies a micro-batch in case of replay."""


@dataclass(frozen=True)
class FolderBroker:
    """A broker that stores topics as Parquet files under ``<root>/<topic>/<batch>/``.

    A batch is committed with one rename per topic and skipped if it already exists, so each message
    is stored exactly once even if its batch is replayed. File modification times follow task order,
    and a stream reads ``max_files_per_trigger`` files at a time in that order.
    With ``report_position``, the query progress includes the latest arrival time read.
    """

    spark: SparkSession
    root: str
    max_files_per_trigger: int | None = None
    report_position: bool = False

    def _folder(self, topic: str) -> StoragePath:
        return StoragePath(self.spark, self.root) / topic

    def _load(self, reader, topic: str, schema: str) -> DataFrame:
        topic_dir = self._folder(topic).make_folder()
        return (
            reader.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(topic_dir.path)
        )

    def _messages(self, reader, topic: str) -> DataFrame:
        return self._load(reader, topic, "value binary").select(
            F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(
                "message_id"
            ),
            F.lit(0).alias("partition_no"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
            F.col("value").alias("payload"),
        )

    def read(self, topic: str) -> DataFrame:
        return self._messages(self.spark.read, topic)

    def read_with_headers(self, topic: str, header_schema: str) -> DataFrame:
        """Read all messages as ``payload`` plus the columns declared in ``header_schema``."""
        messages = self._load(self.spark.read, topic, f"value binary, {header_schema}")
        return messages.withColumnRenamed("value", "payload")

    def read_stream(self, topic: str, since: datetime | None = None) -> DataFrame:
        reader = create_file_stream_reader(self.spark, self.max_files_per_trigger)
        messages = self._messages(reader.option("ignoreMissingFiles", True), topic)
        if since:
            messages = messages.filter(F.col("arrived_at") >= F.lit(since))
        if not self.report_position:
            return messages
        position = F.max(F.unix_micros("arrived_at")).alias("read_until")
        return messages.observe(POSITION_METRIC_PREFIX + topic, position)

    def waiting(self, topic: str, read_until: int) -> int:
        """Count the messages after a reported position (consumer lag), reading only file footers."""
        is_unread = F.col("arrived_at") > F.timestamp_micros(F.lit(read_until))
        return self.read(topic).filter(is_unread).count()

    def publish(self, messages: DataFrame, batch: str | None = None) -> None:
        batch_name = batch or uuid.uuid4().hex
        staging_dir = self._folder(batch_name).draft()
        records = messages.withColumn("value", F.col("value").cast("binary"))
        records.write.partitionBy("topic").parquet(staging_dir.path)
        for topic_dir in staging_dir.glob("topic=*"):
            target = self._folder(topic_dir.name.removeprefix("topic=")) / batch_name
            if not target.exists():
                _set_sequential_mtimes(topic_dir)
                topic_dir.move_to(target)
        staging_dir.remove()


def _set_sequential_mtimes(directory: StoragePath) -> None:
    """Give part files increasing modification times in task order.

    Tasks finish in any order, and Spark's file source orders files by modification time.
    """
    millis = 0
    for file in sorted(
        directory.glob("part-*"), key=lambda file: (len(file.name), file.name)
    ):
        millis = max(millis + 1, time.time_ns() // 10**6)
        file.set_modified(millis)


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka broker with at-least-once delivery. Requires the ``spark-sql-kafka`` package."""

    spark: SparkSession
    servers: str = "localhost:9092"
    max_offsets_per_trigger: int | None = None
    options: dict[str, str] = field(default_factory=dict)

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def source_options(
        self, topic: str, since: datetime | None = None
    ) -> dict[str, str]:
        options = {"subscribe": topic, "failOnDataLoss": "false"}
        if since is None:
            options["startingOffsets"] = "earliest"
        else:
            options["startingTimestamp"] = str(int(since.timestamp() * 1000))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        if self.max_offsets_per_trigger:
            options["maxOffsetsPerTrigger"] = str(self.max_offsets_per_trigger)
        return options | self._connection()

    def read(self, topic: str) -> DataFrame:
        reader = self.spark.read.format("kafka").options(**self.source_options(topic))
        return from_kafka_records(reader.load())

    def read_stream(self, topic: str, since: datetime | None = None) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.source_options(topic, since)
        )
        return from_kafka_records(reader.load())

    def publish(self, messages: DataFrame, batch: str | None = None) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            **self._connection()
        ).save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. The ID packs the partition above a 48-bit offset."""
    message_id = F.shiftleft(F.col("partition").cast("bigint"), 48) + F.col("offset")
    return records.select(
        message_id.alias("message_id"),
        F.col("partition").alias("partition_no"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    headers = [
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in messages.columns
        if name not in ("topic", "value")
    ]
    columns = ["topic", "value", F.array(*headers).alias("headers")]
    return messages.select(*columns if headers else columns[:2])
