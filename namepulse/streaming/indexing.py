"""Stage 3: store count messages, either partitioned by emission date or as a graph."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from namepulse.functions.payloads import to_json_line
from namepulse.operators.count_messages import coerce_counts, decode_counts
from namepulse.operators.stored_counts import latest_counts
from namepulse.schemas import COUNT_KEY
from namepulse.sources.daily import DailyStore, index_name, with_day
from namepulse.sources.versioned import MergeOnReadTable
from namepulse.streaming.runner import (
    RunConfig,
    start_foreach_batch,
    start_table_sink,
    supervise,
)


def build_index_records(messages: DataFrame, count_type: str = "bigint") -> DataFrame:
    """Convert count messages to index records. ``day`` is null without a valid emission time."""
    counts = coerce_counts(messages, count_type).drop("arrived_at")
    return with_day(counts).withColumn("index_name", index_name())


def start_indexing(
    messages: DataFrame, path: str, run: RunConfig, count_type: str = "bigint"
) -> StreamingQuery:
    """Append each index record exactly once to a table partitioned by emission date."""
    records = build_index_records(messages, count_type)
    return start_table_sink(records, path, run, {"job": "index"}, partition="day")


def index_with_retention(
    messages: DataFrame,
    store: DailyStore,
    run: RunConfig,
    keep_days: int,
    *other_queries: StreamingQuery,
) -> None:
    """Index until stopped or drained, and once a day expire all but the last ``keep_days`` days.

    The retention period includes today. ``other_queries`` are supervised with the indexing query.
    """
    if keep_days < 1:
        raise ValueError("keep_days must be positive")

    def get_cutoff() -> date:
        return datetime.now(UTC).date() - timedelta(days=keep_days - 1)

    expire_once = cache(store.expire)
    with store.indexing() as path:
        query = start_indexing(messages, path, run)
        supervise(
            query,
            *other_queries,
            upkeep=None if run.drain else lambda: expire_once(get_cutoff()),
        )
    store.expire(get_cutoff())


def print_records(records: DataFrame) -> None:
    """Print each record as a JSON line, fetching one partition at a time to the driver."""
    for (line,) in records.select(to_json_line(*records.columns)).toLocalIterator():
        print(line)


def start_echo(
    messages: DataFrame, run: RunConfig, rows: int | None = None
) -> StreamingQuery:
    """Print all index records, or only the first ``rows`` records of each micro-batch."""

    def print_batch(records: DataFrame, batch: str) -> None:
        print_records(records if rows is None else records.limit(rows))

    return start_foreach_batch(
        build_index_records(messages), print_batch, run, {"job": "echo"}, cached=False
    )


def _get_latest_edges(edges: DataFrame) -> DataFrame:
    return latest_counts(edges, ["arrived_at", "message_id"])


class CountGraph:
    """Stores counts as a graph of entity nodes, window nodes and one weighted edge per count.

    Nodes are committed before the edges that reference them, and all three commits are idempotent
    per batch, so the job can stop at any point and resume from a valid graph.
    """

    def __init__(
        self, spark: SparkSession, path: str, count_type: str = "bigint"
    ) -> None:
        self.names = MergeOnReadTable(
            spark, f"{path}/names", lambda rows: rows.distinct()
        )
        self.windows = MergeOnReadTable(
            spark, f"{path}/windows", lambda rows: rows.distinct()
        )
        self.edges = MergeOnReadTable(spark, f"{path}/edges", _get_latest_edges)
        self._count_type = count_type

    def start(self, messages: DataFrame, run: RunConfig) -> StreamingQuery:
        edges = decode_counts(messages, [*COUNT_KEY, "mention_count"], self._count_type)
        return start_foreach_batch(
            edges.drop("emitted_at"), self._load, run, {"job": "graph"}
        )

    def _load(self, edges: DataFrame, batch: str) -> None:
        self.names.add(edges.select("entity", "entity_type"), batch)
        self.windows.add(edges.select("window_start", "window_end"), batch)
        self.edges.add(edges, batch)

    def name_degrees(self) -> DataFrame:
        """Return each entity's window count, total edge weight, and first and last window."""
        return (
            self.edges.read()
            .groupBy("entity", "entity_type")
            .agg(
                F.count("*").alias("windows"),
                F.sum("mention_count").alias("total"),
                F.min("window_start").alias("first_window"),
                F.max("window_start").alias("last_window"),
            )
        )
