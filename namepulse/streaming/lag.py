"""Rate-limited backlog consumption and consumer lag monitoring."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.types import StructType

from namepulse.operators.article_messages import decode_articles
from namepulse.schemas import TABLE_SCHEMAS
from namepulse.settings import ARTICLES_TOPIC
from namepulse.sources.location import StoragePath
from namepulse.sources.message_log import MessageLog
from namepulse.sources.tables import append_batch, read_batches
from namepulse.sources.topics import POSITION_METRIC_PREFIX, FolderBroker
from namepulse.streaming.runner import (
    MAX_LAG_MESSAGES,
    RunConfig,
    catch_up,
    start_foreach_batch,
    supervise,
)

log = logging.getLogger(__name__)

CONSUMED_ARTICLES_SCHEMA = (
    f"message_id bigint, partition_no int, {TABLE_SCHEMAS['articles']}"
)
LAG_SCHEMA = (
    "delivery_no int, partition_no int, consumed bigint, decoded bigint, lag_messages bigint, "
    "oldest_waiting timestamp, warning boolean"
)


def _parse_partition_offsets(offsets_json: str | None) -> dict[tuple[str, int], int]:
    """Parse source offsets by (topic, partition). Return an empty dict if it is unpartitioned."""
    topic_offsets = (
        json.loads(offsets_json) if (offsets_json or "").startswith("{") else {}
    )
    return {
        (topic, int(partition)): offset
        for topic, partition_offsets in topic_offsets.items()
        if isinstance(partition_offsets, dict)
        for partition, offset in partition_offsets.items()
    }


class LagMonitor(StreamingQueryListener):
    """Logs each partition's lag after every micro-batch, as a warning if above ``threshold``.

    Lag is the partition's end offset minus the query's committed offset. Kafka reports both in the
    query progress. For a ``MessageLog``, pass its ``ends``. For file-based topics, pass their
    broker as ``folders``, with ``report_position`` enabled. If ``job`` is set, only queries whose
    name contains it are monitored.
    """

    def __init__(
        self,
        threshold: int = MAX_LAG_MESSAGES,
        ends: Callable[[], Mapping[int, int]] = dict,
        job: str = "",
        folders: FolderBroker | None = None,
    ) -> None:
        self._threshold = threshold
        self._ends = ends
        self._job = job
        self._folders = folders

    @contextmanager
    def watching(self, spark: SparkSession) -> Iterator[None]:
        spark.streams.addListener(self)
        try:
            yield
        finally:
            spark._jsc.sc().listenerBus().waitUntilEmpty()
            spark.streams.removeListener(self)

    def onQueryStarted(self, event) -> None:
        """No-op: a query has no offsets before its first micro-batch."""

    def onQueryTerminated(self, event) -> None:
        """No-op: the final lag was already logged after the last micro-batch."""

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if (
            self._job not in (progress.name or "")
            or "addBatch" not in progress.durationMs
        ):
            return
        for topic, partition, lag in self._lags(progress):
            level = logging.WARNING if lag > self._threshold else logging.INFO
            log_format = "%s: partition %d of %s is %d messages behind (threshold %d)"
            log.log(
                level, log_format, progress.name, partition, topic, lag, self._threshold
            )

    def _lags(self, progress) -> Iterator[tuple[str, int, int]]:
        end_offsets = self._ends()
        for source in progress.sources:
            latest_offsets = _parse_partition_offsets(source.latestOffset)
            for key, offset in sorted(
                _parse_partition_offsets(source.endOffset).items()
            ):
                yield *key, end_offsets.get(
                    key[1], latest_offsets.get(key, offset)
                ) - offset
        for name, row in progress.observedMetrics.items() if self._folders else ():
            if name.startswith(POSITION_METRIC_PREFIX) and row.read_until is not None:
                topic = name.removeprefix(POSITION_METRIC_PREFIX)
                yield topic, 0, self._folders.waiting(topic, row.read_until)


class BoundedConsumer:
    """Decodes article messages, at most ``limit`` per partition in each micro-batch.

    The message ``log``, the decoded articles and each micro-batch's per-partition lag are stored
    under ``path``. The limit and the threshold can be changed between restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        limit: int,
        threshold: int = MAX_LAG_MESSAGES,
    ) -> None:
        self._spark = spark
        self._root = StoragePath(spark, path)
        self._limit, self._threshold = limit, threshold
        self.log = MessageLog(spark, (self._root / ARTICLES_TOPIC).path)

    def articles(self) -> DataFrame:
        return read_batches(
            self._spark, (self._root / "articles").path, CONSUMED_ARTICLES_SCHEMA
        )

    def lag(self) -> DataFrame:
        """Return lag metrics per micro-batch and partition, including caught-up partitions."""
        return read_batches(self._spark, (self._root / "lag").path, LAG_SCHEMA)

    def start(self, run: RunConfig) -> StreamingQuery:
        """Consume the log until stopped. Each delivery is one micro-batch."""
        offset_ranges = self.log.claims(self._limit)
        settings = {"job": "bounded consumer"}
        unbounded_run = replace(run, drain=False)
        return start_foreach_batch(
            offset_ranges, self._consume, unbounded_run, settings, cached=False
        )

    def run(self, messages: DataFrame, run: RunConfig) -> None:
        """Ingest a message stream into the log and consume it while logging consumer lag.

        Ingestion only assigns offsets and is not rate-limited. If ``run.drain`` is set, all pending
        messages are ingested first, and the call returns once the consumer has caught up.
        """
        ingest_run = replace(run, checkpoint=f"{run.checkpoint}/intake")
        consumer_run = replace(run, checkpoint=f"{run.checkpoint}/consumer")
        ingest_query = start_foreach_batch(
            messages, self.log.append, ingest_run, {"job": "intake"}
        )
        queries = [ingest_query]
        monitor = LagMonitor(
            self._threshold, self.log.ends, consumer_run.job_id(self._spark)
        )
        with monitor.watching(self._spark):
            try:
                if run.drain:
                    supervise(ingest_query)
                queries.append(self.start(consumer_run))
                if run.drain:
                    catch_up(queries[-1])
                else:
                    supervise(*queries)
            finally:
                for query in queries:
                    query.stop()

    def _consume(self, offset_ranges: DataFrame, batch: str) -> None:
        range_rows = offset_ranges.collect()
        if not range_rows:
            return
        messages = self.log.read(
            {row.partition_no: (row.start, row.stop) for row in range_rows}
        )
        articles = decode_articles(messages, kept=["message_id", "partition_no"])
        written_articles = append_batch(articles, (self._root / "articles").path, batch)
        tagged_df = messages.select("partition_no", F.lit(False).alias("is_article"))
        tagged_df = tagged_df.union(
            written_articles.select("partition_no", F.lit(True))
        )
        counts = {
            tuple(key): count
            for *key, count in tagged_df.groupBy(tagged_df.columns).count().collect()
        }
        oldest_pending = self.log.oldest_from(
            {row.partition_no: row.stop for row in range_rows}
        )
        end_offsets = self.log.ends()
        schema = to_arrow_schema(StructType.fromDDL(LAG_SCHEMA))
        lag_records = [
            {
                "delivery_no": delivery_no,
                "partition_no": partition,
                "consumed": counts.get((partition, False), 0),
                "decoded": counts.get((partition, True), 0),
                "lag_messages": end_offsets[partition] - stop_offset,
                "oldest_waiting": oldest_pending.get(partition),
                "warning": end_offsets[partition] - stop_offset > self._threshold,
            }
            for delivery_no, partition, _, stop_offset in range_rows
        ]
        lag_df = self._spark.createDataFrame(pa.Table.from_pylist(lag_records, schema))
        append_batch(lag_df.coalesce(1), (self._root / "lag").path, batch)
