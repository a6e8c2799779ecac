"""Readers for the news API responses that a poller writes to the landing zone.

The poller itself is not part of this library. It may write responses in either of two layouts:

* ``parquet``: rows with the columns of ``schemas.TABLE_SCHEMAS["feed_polls"]``.
* ``files``: one file per response body, at
  ``<source>/<request time in epoch milliseconds>_<poll id>_<HTTP status>.json``. After a timeout
  the status is ``none`` and the file holds the error text, because Spark skips empty files.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namepulse.schemas import TABLE_SCHEMAS
from namepulse.sources.location import pattern_of_uri
from namepulse.sources.tables import create_file_stream_reader

LAYOUTS = ("parquet", "files")
MAX_FILES = 1000

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_FILE_NAME_PATTERN = r"([^/]+)/(\d+)_(\d+)_(\d+|none)\.json$"
_BYTES_PER_TASK = 64 * 2**20
# Responses with a null poll time go into the first batch.
_MIN_TIMESTAMP_SENTINEL = -(2**62)


def read_poll_responses(
    spark: SparkSession, path: str, layout: str = "parquet", *, streaming: bool = False
) -> DataFrame:
    """Read one row per response. With ``streaming``, each micro-batch has all new responses."""
    return _load_responses(
        create_file_stream_reader(spark) if streaming else spark.read, path, layout
    )


def _load_responses(
    reader, paths: str | list[str], layout: str, *metadata_columns: str
) -> DataFrame:
    if layout == "parquet":
        responses = (
            reader.format("parquet").schema(TABLE_SCHEMAS["feed_polls"]).load(paths)
        )
        return responses.select("*", *metadata_columns)
    if layout != "files":
        raise ValueError(f"layout must be one of {LAYOUTS}, not {layout!r}")
    files = (
        reader.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(recursiveFileLookup=True, pathGlobFilter="*.json")
        .load(paths)
    )
    source, millis, poll_id, status = (
        F.regexp_extract("path", _FILE_NAME_PATTERN, group) for group in (1, 2, 3, 4)
    )
    return files.filter(F.col("path").rlike(_FILE_NAME_PATTERN)).select(
        poll_id.try_cast("bigint").alias("poll_id"),
        source.alias("source"),
        F.timestamp_millis(millis.try_cast("bigint")).alias("polled_at"),
        status.try_cast("int").alias("http_status"),
        F.col("content").cast("string").alias("payload"),
        *metadata_columns,
    )


class Backlog(NamedTuple):
    """New ``files`` with their min and max poll times, and the batch boundaries (``cuts``).

    Each batch covers ``(previous boundary, next boundary]``. Times are in microseconds.
    """

    files: Sequence[tuple[str, int, int]]
    cuts: Sequence[int]
    total_bytes: int

    @property
    def deliveries(self) -> int:
        return len(self.cuts) + 1 if self.files else 0


@dataclass(frozen=True)
class Landing:
    """A landing directory whose responses are read in bounded batches, ordered by poll time.

    Spark's own file limit orders files by modification time. If a backlog were copied one source
    at a time, the second source would arrive behind the watermark and be dropped. This class first
    scans only the poll times of all new files, then splits the backlog into time ranges across all
    of them. Each batch holds roughly ``max_files`` files' or ``max_bytes``' worth of responses.
    """

    spark: SparkSession
    path: str
    layout: str = "parquet"
    max_files: int = MAX_FILES
    max_bytes: float = math.inf

    def __post_init__(self) -> None:
        if self.max_files < 1 or self.max_bytes <= 0:
            raise ValueError("max_files and max_bytes must be positive")

    def arrivals(self) -> DataFrame:
        """Stream the poll time and file metadata of each new response, without reading payloads."""
        metadata_columns = ("_metadata.file_path", "_metadata.file_size")
        responses = _load_responses(
            create_file_stream_reader(self.spark),
            self.path,
            self.layout,
            *metadata_columns,
        )
        return responses.select(
            "file_path", "file_size", F.unix_micros("polled_at").alias("time")
        )

    def cut(self, arrivals: DataFrame) -> Backlog:
        """Split a micro-batch into bounded batches by poll time.

        Like Spark's file source, this holds one entry per file on the driver.
        """
        poll_time = F.coalesce("time", F.lit(_MIN_TIMESTAMP_SENTINEL))
        file_stats = (
            arrivals.groupBy("file_path", "file_size")
            .agg(F.min(poll_time), F.max(poll_time))
            .collect()
        )
        files = [(path, min_ts, max_ts) for path, _, min_ts, max_ts in file_stats]
        total_bytes = sum(file.file_size for file in file_stats)
        num_batches = math.ceil(
            max(len(files) / self.max_files, total_bytes / self.max_bytes)
        )
        if num_batches <= 1:
            return Backlog(files, [], total_bytes)
        probabilities = [i / num_batches for i in range(1, num_batches)]
        boundaries = set(
            map(int, arrivals.approxQuantile("time", probabilities, 0.01 / num_batches))
        )
        return Backlog(
            files,
            sorted(boundaries - {max(max_ts for *_, max_ts in files)}),
            total_bytes,
        )

    def delivery(self, backlog: Backlog, batch_index: int) -> DataFrame:
        """Read one batch of responses, opening only the files that overlap its time range.

        The result is range-partitioned by poll time, so the files written to a topic are in order.
        """
        lower, upper = [-math.inf, *backlog.cuts, math.inf][
            batch_index : batch_index + 2
        ]
        files = [
            path
            for path, min_ts, max_ts in backlog.files
            if max_ts > lower and min_ts <= upper
        ]
        responses = _load_responses(
            self.spark.read, list(map(pattern_of_uri, files)), self.layout
        )
        poll_time = F.col("polled_at")
        if math.isfinite(lower):
            responses = responses.filter(poll_time > F.timestamp_micros(F.lit(lower)))
        if math.isfinite(upper):
            responses = responses.filter(
                (poll_time <= F.timestamp_micros(F.lit(upper))) | poll_time.isNull()
            )
        num_tasks = backlog.total_bytes // (backlog.deliveries * _BYTES_PER_TASK)
        num_cores = self.spark.sparkContext.defaultParallelism
        return responses.repartitionByRange(
            max(num_tasks, num_cores), poll_time, "poll_id"
        )
