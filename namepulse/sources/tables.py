"""Batch and streaming access to the stored Parquet tables, using their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from namepulse.schemas import TABLE_SCHEMAS
from namepulse.sources.location import StoragePath

# Below this many bytes per core, a table has too few input splits to keep all cores busy.
_BYTES_PER_CORE = 32 * 2**20

_MESSAGE_LOG_TABLES = ("article_messages", "count_messages")


def create_file_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Create a stream reader that reads up to ``max_files`` per micro-batch, oldest first.

    ``maxFileAge`` is effectively disabled. By default Spark ignores files more than a week older
    than the newest one, which would skip backfilled files.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


class Table:
    """A table stored at ``<data_dir>/<name>.parquet``, as a single file or a directory."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str) -> None:
        self.spark = spark
        self.schema = TABLE_SCHEMAS[name]
        self.location = StoragePath(spark, data_dir) / f"{name}.parquet"
        self._expires = name in _MESSAGE_LOG_TABLES

    @cached_property
    def size(self) -> int:
        return self.location.size()

    @property
    def pattern(self) -> str:
        """The table path as a glob, since file streams reject a plain path to a single file."""
        return f"{self.location.parent}/{{{self.location.name}}}"

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.location.path)

    def stream(self, max_bytes: int | None = None) -> DataFrame:
        """Stream the table's files, reading about ``max_bytes`` per micro-batch.

        Message log files that expire before they are read are skipped.
        """
        reader = create_file_stream_reader(self.spark).schema(self.schema)
        reader = reader.option("ignoreMissingFiles", self._expires)
        if max_bytes:
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        return reader.parquet(self.pattern)

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition a small table's rows across all cores before expensive parsing or matching.

        A large table already has enough input splits and is not shuffled.
        """
        num_cores = self.spark.sparkContext.defaultParallelism
        return (
            rows.repartition(num_cores)
            if self.size < num_cores * _BYTES_PER_CORE
            else rows
        )


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Table(spark, data_dir, name).read()


def load_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table and repartition it if it is small, for jobs with expensive per-row work."""
    table = Table(spark, data_dir, name)
    return table.spread(table.read())


def append_batch(rows: DataFrame, path: str, batch: str) -> DataFrame:
    """Atomically append a micro-batch to the table at ``path``, unless it was already written.

    The rows are always evaluated, because that is what commits the streaming state. Returns the
    batch as read back from storage.
    """
    target = StoragePath(rows.sparkSession, path) / batch
    staging_dir = target.draft()
    observation = Observation()
    rows.observe(observation, F.count("*").alias("rows")).write.parquet(
        staging_dir.path
    )
    if observation.get.get("rows") and not target.exists():
        staging_dir.move_to(target)
    else:
        staging_dir.remove()
    paths = [target.path] if target.exists() else []
    return rows.sparkSession.read.schema(rows.schema).parquet(*paths)


def read_batches(
    spark: SparkSession, path: str, schema: str, streaming: bool = False
) -> DataFrame:
    """Read all batches written by ``append_batch``, including future ones if ``streaming``."""
    table_dir = StoragePath(spark, path).make_folder()
    reader = create_file_stream_reader(spark) if streaming else spark.read
    return (
        reader.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(table_dir.path)
    )
