"""A file-based message log with per-partition offsets, like a broker topic.

Spark's file source can only limit a micro-batch to whole files and does not report its backlog.
With offsets, a consumer can read a fixed number of messages from every partition and compute its
lag as the end offset minus its current offset.
"""

from __future__ import annotations

import threading
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Mapping
from operator import attrgetter
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namepulse.schemas import TABLE_SCHEMAS
from namepulse.sources import claims
from namepulse.sources.claims import INDEX_FILE, format_segment_dir
from namepulse.sources.location import StoragePath, escape_glob

_SORT_COLUMNS = ("partition_no", "arrived_at", "message_id")
_SEGMENT_SCHEMA = f"{TABLE_SCHEMAS['article_messages']}, segment bigint, row bigint"


class _IndexEntry(NamedTuple):
    """The offset range of one partition in one file, and the ``row`` of its first message."""

    partition: int
    start: int
    stop: int
    segment: int
    file: str
    row: int
    oldest_micros: int


class MessageLog:
    """A log of sorted Parquet segments, each indexed with one entry per file and partition.

    Supports one writer at a time and any number of concurrent readers.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.root = StoragePath(spark, path)
        self._extents: dict[int, list[_IndexEntry]] = defaultdict(list)
        self._batches: list[str | None] = []
        self._lock = threading.Lock()

    def ends(self) -> dict[int, int]:
        """Return each partition's end offset, i.e. the offset of its next message."""
        with self._lock:
            while (
                file := self.root / format_segment_dir(len(self._batches)) / INDEX_FILE
            ).exists():
                index = file.read_json()
                self._batches.append(index["batch"])
                for entry in map(_IndexEntry._make, index["extents"]):
                    self._extents[entry.partition].append(entry)
            return {
                partition: entries[-1].stop
                for partition, entries in self._extents.items()
            }

    def append(self, messages: DataFrame, batch: str | None = None) -> None:
        """Atomically append messages, ordered by ``arrived_at`` and ``message_id``.

        The sort uses range partitioning, so a skewed log partition is still spread over all tasks.
        This is a no-op if ``batch`` matches the most recently appended batch.
        """
        end_offsets = self.ends()
        segment = len(self._batches)
        if batch is not None and self._batches[-1:] == [batch]:
            return
        target = self.root / format_segment_dir(segment)
        staging_dir = target.draft()
        messages.orderBy(*_SORT_COLUMNS).select(
            *_SORT_COLUMNS,
            F.col("payload").cast("binary"),
            F.lit(segment).cast("bigint").alias("segment"),
            F.monotonically_increasing_id().alias("row"),
        ).write.parquet(staging_dir.path)
        staged_df = self.spark.read.schema(_SEGMENT_SCHEMA).parquet(staging_dir.path)
        file_stats = staged_df.groupBy("partition_no", "_metadata.file_name").agg(
            F.min("row").alias("row"), F.count("*"), F.min(F.unix_micros("arrived_at"))
        )
        entries = []
        sorted_stats = sorted(file_stats.collect(), key=attrgetter("row"))
        for partition, file, row, count, oldest_micros in sorted_stats:
            start = end_offsets.get(partition, 0)
            end_offsets[partition] = start + count
            entries.append(
                _IndexEntry(
                    partition, start, start + count, segment, file, row, oldest_micros
                )
            )
        (staging_dir / INDEX_FILE).publish_json(
            {"batch": batch, "extents": entries, "ends": end_offsets}
        )
        staging_dir.move_to(target)

    def _overlapping(self, partition: int, start: int, stop: int) -> list[_IndexEntry]:
        entries = self._extents.get(partition, []) if start < stop else []
        first = bisect_right(entries, start, key=attrgetter("stop"))
        return entries[first : bisect_left(entries, stop, key=attrgetter("start"))]

    def read(self, offset_ranges: Mapping[int, tuple[int, int]]) -> DataFrame:
        """Read each partition's ``[start, stop)`` offset range, opening only overlapping files."""
        self.ends()
        files, conditions = set(), []
        for partition, (start, stop) in offset_ranges.items():
            if entries := self._overlapping(partition, start, stop):
                files |= {
                    f"{format_segment_dir(entry.segment)}/{entry.file}"
                    for entry in entries
                }
                first, last = entries[0], entries[-1]
                conditions.append(
                    f"partition_no = {partition}"
                    f" AND segment BETWEEN {first.segment} AND {last.segment}"
                    f" AND (segment > {first.segment} OR row >= {first.row + start - first.start})"
                    f" AND (segment < {last.segment} OR row < {last.row + stop - last.start})"
                )
        paths = [escape_glob((self.root / file).path) for file in sorted(files)]
        messages = self.spark.read.schema(_SEGMENT_SCHEMA).parquet(*paths)
        return messages.filter(" OR ".join(conditions) or "false").drop(
            "segment", "row"
        )

    def oldest_from(self, offsets: Mapping[int, int]) -> dict[int, int]:
        """Return each partition's earliest arrival time at or after its offset, in microseconds.

        Partitions with no remaining messages are omitted.
        """
        next_messages = self.read(
            {partition: (offset, offset + 1) for partition, offset in offsets.items()}
        )
        earliest_arrivals, end_offsets = {}, self.ends()
        for partition, arrival_micros in next_messages.select(
            "partition_no", F.unix_micros("arrived_at")
        ).collect():
            later_entries = self._overlapping(
                partition, offsets[partition], end_offsets[partition]
            )[1:]
            earliest_arrivals[partition] = min(
                [arrival_micros, *(entry.oldest_micros for entry in later_entries)]
            )
        return earliest_arrivals

    def claims(self, limit: int) -> DataFrame:
        """Stream offset ranges, covering the next ``limit`` offsets per partition per micro-batch.

        Each row has ``delivery_no``, ``partition_no`` and the ``start`` and ``stop`` offsets to
        pass to ``read``. The consumer position is the stream's own offset, so Spark checkpoints it.
        The source polls the log through PyArrow, which must be able to access it from the driver.
        """
        if limit < 1:
            raise ValueError("the limit must be positive")
        cloudpickle.register_pickle_by_value(claims)
        self.spark.dataSource.register(claims.ClaimSource)
        options = {
            "log": self.root.qualified(),
            "topic": self.root.name,
            "limit": limit,
        }
        return (
            self.spark.readStream.format(claims.ClaimSource.name())
            .options(**options)
            .load()
        )
