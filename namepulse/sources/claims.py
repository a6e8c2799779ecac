"""Streaming source that emits ``MessageLog`` offset ranges, rate-limited per partition.

Spark runs Python streaming sources in a process that cannot import packages shipped with the job.
This module is therefore pickled by value and must not import anything else from the library.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

INDEX_FILE = "_index.json"


def format_segment_dir(segment: int) -> str:
    return f"{segment:012d}"


class ClaimSource(DataSource):
    """Data source that emits one offset range per partition in each micro-batch.

    Requires the options ``log`` (log URI), ``topic`` (topic name) and ``limit`` (maximum messages
    per partition per micro-batch).
    """

    @classmethod
    def name(cls) -> str:
        return "message_log_claims"

    def schema(self) -> str:
        return "delivery_no int, partition_no int, start bigint, stop bigint"

    def simpleStreamReader(self, schema) -> SimpleDataSourceStreamReader:
        return _ClaimReader(
            self.options["log"], self.options["topic"], int(self.options["limit"])
        )


class _ClaimReader(SimpleDataSourceStreamReader):
    """Reader that tracks Kafka-style offsets by topic and partition, plus a batch counter."""

    def __init__(self, log: str, topic: str, limit: int) -> None:
        self._log = log
        self._topic = topic
        self._limit = limit
        self._segments = 0
        self._ends: dict[str, int] = {}

    def _catch_up(self) -> None:
        scheme, _, path = self._log.partition(":")
        if scheme == "file":
            filesystem = fs.LocalFileSystem()
        else:
            filesystem, path = fs.FileSystem.from_uri(self._log)
        while True:
            index_path = f"{path}/{format_segment_dir(self._segments)}/{INDEX_FILE}"
            if not filesystem.get_file_info(index_path).is_file:
                return
            with filesystem.open_input_stream(index_path) as index_file:
                self._ends = json.loads(index_file.read())["ends"]
            self._segments += 1

    def initialOffset(self) -> dict:
        return {"_deliveries": 0, self._topic: {}}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        self._catch_up()
        start_offsets = start[self._topic]
        end_offsets = {
            partition: min(start_offsets.get(partition, 0) + self._limit, end)
            for partition, end in self._ends.items()
        }
        if end_offsets == start_offsets:
            return iter(()), start
        end = {"_deliveries": start["_deliveries"] + 1, self._topic: end_offsets}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        start_offsets = start[self._topic]
        delivery_no = end["_deliveries"]
        end_offsets = end[self._topic].items()
        return iter(
            [
                (
                    delivery_no,
                    int(partition),
                    start_offsets.get(partition, 0),
                    end_offset,
                )
                for partition, end_offset in end_offsets
            ]
        )
