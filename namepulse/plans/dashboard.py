"""Jobs that write, maintain and rank the day-partitioned entity counts."""

from __future__ import annotations

from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namepulse.operators import stored_counts
from namepulse.operators.aliases import sum_by_canonical_entity
from namepulse.operators.count_messages import decode_counts
from namepulse.operators.ranking import get_top_entities, get_top_rows
from namepulse.schemas import INDEXED_COUNTS_SCHEMA
from namepulse.settings import TOP_N
from namepulse.sources.daily import DailyStore, read_counts, write_counts
from namepulse.sources.tables import Table, load, load_repartitioned
from namepulse.sources.versioned import VersionedTable
from namepulse.sources.workspace import Workspace
from namepulse.streaming import indexing, leaders
from namepulse.streaming.replay import ReplayTable, replay

__all__ = [
    "top_entities_dashboard",
    "top_entities_in_range",
    "top_merged_entities",
    "index_counts_stream",
    "live_top_entities_stream",
    "moving_top_entities_stream",
    "graph_load_stream",
    "daily_index_summary",
    "compact_stored_counts",
    "expire_stored_counts",
    "upsert_count_messages",
    "corrected_entity_totals",
    "leader_timeline",
    "daily_leaders_by_type",
    "missing_windows",
]

# Counts in ``count_messages`` are 32-bit, so a larger value indicates corrupt data.
_COUNT_TYPE = "int"

# The time range and filter of the saved dashboard view.
_VIEW_START = datetime(2025, 2, 23, 23, 58, tzinfo=timezone.utc)
_VIEW_END = datetime(2025, 2, 27, 0, 4, tzinfo=timezone.utc)
_VIEW_TYPES = ("ORG", "PRODUCT")

_RETENTION_CUTOFF = date(2025, 2, 23)


def _build_count_message_feed(spark: SparkSession, data_dir: str) -> ReplayTable:
    return ReplayTable(Table(spark, data_dir, "count_messages"), spread=True)


def _get_stored_counts_path(spark: SparkSession, data_dir: str) -> str:
    return Table(spark, data_dir, "stored_counts").location.path


def top_entities_dashboard(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Return the top ``n`` entities by total mention count across all stored days."""
    return get_top_entities(
        read_counts(spark, _get_stored_counts_path(spark, data_dir)), n
    )


def top_merged_entities(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Return the top ``n`` canonical entities and the counts contributed by their aliases."""
    counts = read_counts(spark, _get_stored_counts_path(spark, data_dir))
    return get_top_rows(
        sum_by_canonical_entity(counts, Workspace(spark, "aliases")), "total", n
    )


def top_entities_in_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = _VIEW_START,
    end: datetime = _VIEW_END,
    types: tuple[str, ...] = _VIEW_TYPES,
) -> DataFrame:
    """Return the top ten entities of the given ``types`` by counts emitted in ``[start, end)``."""
    counts = read_counts(spark, _get_stored_counts_path(spark, data_dir), start, end)
    return get_top_entities(counts, where=F.col("entity_type").isin(*types))


def index_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the indexing stage on all count messages and return the resulting daily table."""
    workspace = Workspace(spark, "index")
    path = workspace.path("daily-counts")
    job = partial(indexing.start_indexing, path=path, count_type=_COUNT_TYPE)
    replay(job, workspace, _build_count_message_feed(spark, data_dir))
    indexed = spark.read.schema(INDEXED_COUNTS_SCHEMA).parquet(path)
    indexed = indexed.withColumn(
        "mention_count", F.col("mention_count").cast(_COUNT_TYPE)
    )
    return indexed.select(*indexed.drop("index_name").columns, "index_name")


def live_top_entities_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all count messages and return the final stored all-time ranking."""
    workspace = Workspace(spark, "live-ranking")
    ranking = VersionedTable(spark, workspace.path("ranking"))
    replay(
        partial(leaders.start_live_ranking, ranking=ranking, count_type=_COUNT_TYPE),
        workspace,
        _build_count_message_feed(spark, data_dir),
    )
    return ranking.read()


def moving_top_entities_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all count messages and return the final stored 24-hour sliding-window ranking."""
    workspace = Workspace(spark, "moving-ranking")
    sliding_top_n = leaders.SlidingTopN(
        spark, workspace.path("moving"), count_type=_COUNT_TYPE
    )
    replay(sliding_top_n.start, workspace, _build_count_message_feed(spark, data_dir))
    return sliding_top_n.ranking.read()


def graph_load_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load count messages into node and edge tables and summarize each entity's edges."""
    workspace = Workspace(spark, "count-graph")
    graph = indexing.CountGraph(spark, workspace.path("graph"), _COUNT_TYPE)
    replay(graph.start, workspace, _build_count_message_feed(spark, data_dir))
    return graph.name_degrees()


def daily_index_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write counts partitioned by emission date, then read back and summarize each partition."""
    path = Workspace(spark, "daily-index").path("daily-counts")
    write_counts(load(spark, data_dir, "stored_counts"), path)
    return stored_counts.summarize_days(read_counts(spark, path))


def compact_stored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the daily table, keeping only the latest record per window and entity."""
    table = VersionedTable(
        spark, Workspace(spark, "compact").path("daily-counts"), "day"
    )
    stored_counts.compact(load(spark, data_dir, "stored_counts"), table)
    return table.read()


def expire_stored_counts(
    spark: SparkSession, data_dir: str, cut_off: date = _RETENTION_CUTOFF
) -> DataFrame:
    """Write counts by day, roll up days before ``cut_off`` into totals, and return the table."""
    store = DailyStore(spark, Workspace(spark, "retention").path("daily-counts"))
    store.append(load(spark, data_dir, "stored_counts"))
    store.expire(cut_off)
    return store.read().select(
        "day", "record_id", *stored_counts.COUNT_COLUMNS, "records"
    )


def upsert_count_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert count messages into the stored counts so redeliveries replace existing rows."""
    workspace = Workspace(spark, "upsert")
    table = VersionedTable(spark, workspace.path("daily-counts"), "day")
    stored_counts.upsert(
        load(spark, data_dir, "stored_counts"), "stored", table, workspace
    )
    messages = decode_counts(load_repartitioned(spark, data_dir, "count_messages"))
    stored_counts.upsert(
        messages.withColumnRenamed("message_id", "record_id"),
        "message",
        table,
        workspace,
    )
    return table.read().select(*stored_counts.COUNT_COLUMNS, "origin")


def corrected_entity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entity totals before and after correcting for redeliveries and window overlap."""
    return stored_counts.compute_corrected_totals(
        load(spark, data_dir, "stored_counts")
    )


def leader_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly and running totals for the top ten entities, zero-filling missing hours."""
    counts = load(spark, data_dir, "stored_counts")
    return stored_counts.compute_hourly_top_entity_totals(
        counts, Workspace(spark, "leader-timeline")
    )


def daily_leaders_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten entities per day and type, with their previous day's rank."""
    counts = load(spark, data_dir, "stored_counts")
    return stored_counts.daily_leaders(counts, Workspace(spark, "daily-leaders"))


def missing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive minutes with no stored window so they can be replayed."""
    counts = load(spark, data_dir, "stored_counts")
    return stored_counts.find_window_gaps(counts, Workspace(spark, "missing-windows"))
