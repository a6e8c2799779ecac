"""Start, monitor and stop streaming queries, and validate their checkpoints."""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StateOperatorProgress

from namepulse.functions.times import to_interval_string
from namepulse.sources.location import StoragePath
from namepulse.sources.topics import Broker

log = logging.getLogger(__name__)

MAX_LAG_MESSAGES = 100_000

_POLL_SECONDS = 0.03

# RocksDB keeps streaming state off-heap, so the number of open windows is limited by disk space.
ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Avoid preallocating 4 MB of disk per state store; a join opens four stores per partition.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Avoid a key lookup before every write and delete, which only serves to track the row count.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On local disk, Spark's default checkpoint writer spawns several processes per file, and Hadoop
# already checksums each file. Mounted directories on a cluster keep Spark's defaults.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


class SettingsMismatchError(ValueError):
    """The checkpoint was created with different settings and cannot be resumed."""


@dataclass(frozen=True)
class RunConfig:
    """Checkpoint location and trigger settings for a streaming job.

    By default a job runs continuously; ``every`` sets a trigger interval. With ``drain`` it processes
    all available data and stops. ``idle_batches`` enables no-data micro-batches to close windows.
    """

    checkpoint: str
    every: timedelta | None = None
    drain: bool = False
    idle_batches: bool = True

    def remembered(
        self, spark: SparkSession, filename: str, default_factory: Callable[[], object]
    ):
        """Return a JSON value from the checkpoint, storing ``default_factory()`` on first use."""
        file = StoragePath(spark, self.checkpoint) / filename
        if file.exists():
            return file.read_json()
        value = default_factory()
        file.publish_json(value)
        return value

    def _identity(self, spark: SparkSession) -> dict:
        new_identity = {
            "id": uuid.uuid4().hex[:16],
            "started": datetime.now(timezone.utc).isoformat(),
        }
        return self.remembered(spark, "job.json", lambda: new_identity)

    def job_id(self, spark: SparkSession) -> str:
        """Return an ID that is unique per checkpoint and stable across restarts."""
        return self._identity(spark)["id"]

    def first_started(self, spark: SparkSession) -> datetime:
        return datetime.fromisoformat(self._identity(spark)["started"])

    def late_limit(self, spark: SparkSession, batch_number: int) -> int:
        """Return the time, in microseconds, at or before which ended windows reject this batch's rows.

        This is the previous micro-batch's watermark, which Spark records in the offset log.
        """
        if batch_number == 0:
            return 0
        offset_entry = (
            StoragePath(spark, self.checkpoint) / f"offsets/{batch_number - 1}"
        ).read_bytes()
        return json.loads(offset_entry.splitlines()[1])["batchWatermarkMs"] * 1000

    def require_same_settings(
        self, spark: SparkSession, settings: Mapping[str, object]
    ) -> None:
        """Raise if the checkpoint's state was built with different settings. Nothing is deleted."""
        requested = json.loads(json.dumps(settings, default=str))
        saved = self.remembered(spark, "settings.json", lambda: requested)
        if saved != requested:
            raise SettingsMismatchError(
                f"{self.checkpoint} was made with {saved}, not {requested}; use a new checkpoint"
            )


def start(
    stream: DataFrame,
    configure_sink: Callable[[DataStreamWriter], DataStreamWriter],
    run: RunConfig,
    settings: Mapping[str, object],
    mode: str = "append",
) -> StreamingQuery:
    """Start ``stream``. ``settings`` holds the job name and every parameter its state depends on."""
    spark = stream.sparkSession
    run.require_same_settings(spark, settings)
    writer = stream.writeStream.queryName(f"{settings['job']} {run.job_id(spark)}")
    writer = writer.outputMode(mode).option("checkpointLocation", run.checkpoint)
    if run.drain:
        writer = writer.trigger(availableNow=True)
    elif run.every:
        writer = writer.trigger(processingTime=to_interval_string(run.every))
    with session_settings(spark, _build_query_settings(spark, run)):
        return configure_sink(writer).start()


def _build_query_settings(spark: SparkSession, run: RunConfig) -> dict[str, str]:
    """Return the Spark settings ``run`` requires, plus tuned defaults for unset session keys."""
    defaults = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    if spark.sparkContext.master.partition("[")[0] == "local":
        if StoragePath(spark, run.checkpoint).is_local():
            defaults |= _LOCAL_DISK_SETTINGS
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    else:
        defaults |= ROCKSDB_SETTINGS
    unset = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    return unset | {
        "spark.sql.streaming.noDataMicroBatches.enabled": str(run.idle_batches).lower()
    }


@contextmanager
def session_settings(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Queries copy them at startup, so restoring is safe."""
    original_settings = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start_table_sink(
    stream: DataFrame,
    path: str,
    run: RunConfig,
    settings: Mapping[str, object],
    mode: str = "append",
    partition: str | None = None,
) -> StreamingQuery:
    """Append ``stream`` to a Parquet table with exactly-once semantics."""

    def configure_sink(writer: DataStreamWriter) -> DataStreamWriter:
        writer = writer.format("parquet").option("path", path)
        return writer.partitionBy(partition) if partition else writer

    return start(stream, configure_sink, run, settings, mode)


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], None],
    run: RunConfig,
    settings: Mapping[str, object],
    mode: str = "append",
    cached: bool = True,
) -> StreamingQuery:
    """Call ``handler(batch_df, batch)`` per micro-batch; the ``batch`` ID is stable across retries.

    With ``cached``, each batch is materialized first, which commits the streaming state even if the
    handler is a no-op, and empty batches after batch 0 are skipped.
    """
    job_id = run.job_id(stream.sparkSession)

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        batch = f"{job_id}-{batch_number:012d}"
        if not cached:
            handler(batch_df, batch)
            return
        batch_df.persist()
        try:
            if batch_df.count() or batch_number == 0:
                handler(batch_df, batch)
        finally:
            batch_df.unpersist()

    return start(
        stream, lambda writer: writer.foreachBatch(process_batch), run, settings, mode
    )


def parse_batch_number(batch: str) -> int:
    """Extract Spark's micro-batch number from a batch ID generated by ``start_foreach_batch``."""
    return int(batch.rpartition("-")[2])


def start_broker_sink(
    messages: DataFrame,
    broker: Broker,
    run: RunConfig,
    settings: Mapping[str, object],
    mode: str = "append",
) -> StreamingQuery:
    """Publish a stream of messages, routing each to the topic it specifies."""
    return start_foreach_batch(
        messages, broker.publish, run, settings, mode, cached=False
    )


def catch_up(query: StreamingQuery) -> None:
    """Block until a running query has processed all currently available data."""
    # The first call can return after a source poll that started before the new data arrived.
    query.processAllAvailable()
    query.processAllAvailable()


def _count_state_rows(state_operators: list[StateOperatorProgress]) -> int | None:
    """Count state rows. Return None if RocksDB reports none, as row tracking may be disabled."""
    total = sum(op.numRowsTotal for op in state_operators)
    uses_rocksdb = any("rocksdbPutCount" in op.customMetrics for op in state_operators)
    return None if uses_rocksdb and total <= 0 else total


def get_batch_reports(query: StreamingQuery) -> list[dict]:
    """Return metrics for the query's recent micro-batches, including the job's observed metrics.

    ``dropped_as_late`` counts rows dropped by the watermark. Mentions of one entity in one window
    that were pre-aggregated before the shuffle count as one row. ``messages_behind`` is the maximum
    lag across Kafka partitions. With RocksDB, ``state_rows`` is None unless the state is non-empty
    and ``trackTotalNumberOfRows`` is enabled in the session.
    """
    return [
        {
            "batch": progress.batchId,
            "input_rows": progress.numInputRows,
            "watermark": progress.eventTime.get("watermark"),
            "state_rows": _count_state_rows(progress.stateOperators),
            "state_rows_written": sum(
                op.numRowsUpdated for op in progress.stateOperators
            ),
            "state_rows_released": sum(
                op.numRowsRemoved for op in progress.stateOperators
            ),
            "dropped_as_late": sum(
                op.numRowsDroppedByWatermark for op in progress.stateOperators
            ),
            "messages_behind": max(
                int(source.metrics.get("maxOffsetsBehindLatest", 0))
                for source in progress.sources
            ),
            **{
                name: value
                for row in progress.observedMetrics.values()
                for name, value in row.asDict().items()
            },
        }
        for progress in query.recentProgress
        if "addBatch" in progress.durationMs
    ]


class BatchProgressLogger:
    """Logs each micro-batch of a query once.

    Batches that drop late rows or lag by more than ``max_lag`` messages are logged as warnings.
    """

    def __init__(self, query: StreamingQuery, max_lag: int = MAX_LAG_MESSAGES) -> None:
        self._query = query
        self._max_behind = max_lag
        self._last_batch = -1

    def catch_up(self) -> list[dict]:
        """Log and return the ``get_batch_reports`` entries added since the last call."""
        new_reports = [
            report
            for report in get_batch_reports(self._query)
            if report["batch"] > self._last_batch
        ]
        for report in new_reports:
            should_warn = (
                report["dropped_as_late"]
                or report["messages_behind"] > self._max_behind
            )
            level = logging.WARNING if should_warn else logging.INFO
            log.log(level, "%s: %s", self._query.name, report)
            self._last_batch = report["batch"]
        return new_reports


def supervise(
    *queries: StreamingQuery,
    report_interval: timedelta = timedelta(seconds=10),
    upkeep: Callable[[], object] | None = None,
) -> None:
    """Log batch progress until all ``queries`` terminate, calling ``upkeep`` after each report.

    If a query fails or the process is interrupted, all queries are stopped and the error is
    re-raised. Checkpoints are left intact for the next run.
    """
    progress_loggers = [BatchProgressLogger(query) for query in queries]
    active_queries = list(queries)
    try:
        while active_queries:
            deadline = time.monotonic() + report_interval.total_seconds()
            while active_queries and time.monotonic() < deadline:
                # Sleep in Python rather than block in the JVM so signals can interrupt cleanly.
                time.sleep(_POLL_SECONDS)
                for terminated_query in [
                    query for query in active_queries if not query.isActive
                ]:
                    active_queries.remove(terminated_query)
                    terminated_query.awaitTermination()
            for progress_logger in progress_loggers:
                progress_logger.catch_up()
            if upkeep:
                upkeep()
    except Exception:
        log.exception("a streaming job failed")
        raise
    finally:
        for query in active_queries:
            query.stop()
