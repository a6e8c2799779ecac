"""Replay stored tables through streaming jobs, for backfills and to simulate arrival orders."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from namepulse.sources.location import StoragePath
from namepulse.sources.tables import Table, create_file_stream_reader
from namepulse.sources.workspace import Workspace
from namepulse.streaming.runner import (
    BatchProgressLogger,
    RunConfig,
    catch_up,
    supervise,
)

# Target batch size per core when splitting a table, which bounds a micro-batch and its state.
DELIVERY_BYTES_PER_CORE = 32 * 2**20

# Spark only retains progress metrics for a query's last 100 batches.
_BATCHES_PER_REPORT = 25
_SAMPLES_PER_BATCH = 500


class ReplaySource:
    """A streaming source that emits rows one batch at a time, ordered by the ``delivery`` column.

    Each batch is staged as a directory with as many files as its size requires. It is moved
    atomically into the directory that ``stream`` watches, so it becomes exactly one micro-batch.
    """

    def __init__(self, rows: DataFrame, base_dir: str) -> None:
        spark = rows.sparkSession
        self._root = StoragePath(spark, base_dir)
        self._empty = rows.drop("delivery").limit(0)
        staging_dir = self._root / "waiting"
        rows.hint("rebalance", "delivery").write.partitionBy("delivery").parquet(
            staging_dir.path
        )
        partition_dirs = staging_dir.glob("delivery=*")
        self._waiting = sorted(
            partition_dirs, key=lambda path: int(path.name.partition("=")[2])
        )
        self._inbox = (self._root / "inbox").make_folder()
        self._delivered = 0
        reader = (
            create_file_stream_reader(spark)
            .schema(self._empty.schema)
            .option("recursiveFileLookup", True)
        )
        self.stream = reader.parquet(self._inbox.path)

    @classmethod
    def in_order_of(
        cls, rows: DataFrame, time: Column, count: int, base_dir: str
    ) -> ReplaySource:
        """Split ``rows`` by ``time`` into about ``count`` batches of similar size.

        Rows with equal ``time`` stay in the same batch. The boundaries only balance batch sizes,
        so they are estimated from a sample and ``time`` is evaluated just once for unsampled rows.
        """
        seconds = time.cast("double")
        probabilities = [i / count for i in range(1, count)]
        timestamped_df = rows.withColumn("_seconds", seconds)
        boundaries = []
        if probabilities:
            sample_df = rows.sample(
                min(_SAMPLES_PER_BATCH * count / (rows.count() or 1), 1.0), seed=0
            )
            sample_df = sample_df.select(seconds.alias("seconds"))
            boundaries = sample_df.approxQuantile(
                "seconds", probabilities, 0.01 / count
            )
        splits = [-math.inf, *(sorted(set(boundaries)) or [0.0]), math.inf]
        bucketizer = Bucketizer(
            splits=splits, inputCol="_seconds", outputCol="delivery"
        )
        bucketed_df = bucketizer.transform(timestamped_df.fillna(0.0, ["_seconds"]))
        return cls(
            bucketed_df.select(*rows.columns, F.col("delivery").cast("int")), base_dir
        )

    def __len__(self) -> int:
        return len(self._waiting)

    def deliver(self) -> None:
        """Move the next batch into the watched directory, or an empty batch if none remain."""
        self._delivered += 1
        target = self._inbox / f"{self._delivered:09d}"
        if not self._waiting:
            self._waiting.append(self._root / f"empty-{self._delivered}")
            self._empty.write.parquet(self._waiting[0].path)
        self._waiting.pop(0).move_to(target)


def feed_batches(
    query: StreamingQuery, *sources: ReplaySource, count: int | None = None
) -> list[dict]:
    """Feed ``count`` batches per source to a running query, stop it and return progress reports.

    By default, feed all batches plus an empty one that closes the last completed windows.
    """
    count = max(map(len, sources)) + 1 if count is None else count
    progress_logger = BatchProgressLogger(query)
    reports = []
    try:
        for batch_number in range(1, count + 1):
            for source in sources:
                source.deliver()
            catch_up(query)
            if batch_number == count or batch_number % _BATCHES_PER_REPORT == 0:
                reports += progress_logger.catch_up()
    finally:
        query.stop()
    return reports


def create_replay_config(
    workspace: Workspace, checkpoint: str = "checkpoint"
) -> RunConfig:
    """Create a config for ``feed_batches``: one micro-batch per input batch, no idle batches."""
    return RunConfig(workspace.path(checkpoint), idle_batches=False)


@dataclass(frozen=True)
class ReplayTable:
    """A table to replay. If ``order_by`` is set, batches arrive in ascending time order."""

    table: Table
    order_by: Column | None = None
    spread: bool = False

    @property
    def delivery_bytes(self) -> int:
        return (
            DELIVERY_BYTES_PER_CORE * self.table.spark.sparkContext.defaultParallelism
        )

    @property
    def deliveries_needed(self) -> int:
        return math.ceil(self.table.size / self.delivery_bytes)

    def cut(
        self, at_least: int, base_dir: str, where: Column | None = None
    ) -> ReplaySource:
        """Stage the optionally filtered table in ``base_dir``, batched in ``order_by`` order."""
        df = self.table.read() if where is None else self.table.read().filter(where)
        num_batches = max(at_least, self.deliveries_needed)
        return ReplaySource.in_order_of(df, self.order_by, num_batches, base_dir)


def replay(
    job: Callable[..., StreamingQuery],
    workspace: Workspace,
    *tables: ReplayTable,
    deliveries: int = 2,
) -> None:
    """Run ``job(*streams, run=...)`` over entire tables. Table size only affects the batch count.

    Time-ordered tables are split into ``deliveries`` or more batches. Others are read in place.
    """

    def start_query(streams: list[DataFrame], run_config: RunConfig) -> StreamingQuery:
        pairs = zip(tables, streams)
        return job(
            *(t.table.spread(df) if t.spread else df for t, df in pairs), run=run_config
        )

    if any(t.order_by is not None for t in tables):
        num_batches = max(deliveries, *(t.deliveries_needed for t in tables))
        sources = [
            t.cut(num_batches, workspace.path(f"input-{n}"))
            for n, t in enumerate(tables)
        ]
        feed_batches(
            start_query(
                [source.stream for source in sources], create_replay_config(workspace)
            ),
            *sources,
        )
    else:
        streams = [t.table.stream(t.delivery_bytes) for t in tables]
        supervise(
            start_query(streams, RunConfig(workspace.path("checkpoint"), drain=True))
        )
