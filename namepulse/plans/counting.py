"""Jobs that compute windowed entity counts from article messages or the ``mentions`` table."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namepulse.functions.payloads import decode_utf8
from namepulse.functions.times import parse_fetch_time, period_number
from namepulse.models import capitalized_runs
from namepulse.operators import windows
from namepulse.operators.count_messages import decode_counts
from namepulse.operators.extraction import Extractor
from namepulse.operators.recognizer import ModelExtractor, ModelLoader
from namepulse.plans.extraction import load_dictionary
from namepulse.schemas import COUNT_KEY, WINDOW_COUNTS_SCHEMA
from namepulse.settings import COUNTS_TOPIC, RUNNING_COUNTS_TOPIC, Windowing
from namepulse.sources.tables import Table, load, load_repartitioned
from namepulse.sources.topics import FolderBroker
from namepulse.sources.versioned import VersionedTable
from namepulse.sources.workspace import Workspace
from namepulse.streaming import counting, running
from namepulse.streaming.lateness import RepairableCounts
from namepulse.streaming.replay import (
    ReplaySource,
    ReplayTable,
    create_replay_config,
    feed_batches,
    replay,
)
from namepulse.streaming.runner import RunConfig, supervise

__all__ = [
    "count_entities_stream",
    "count_entities_model_stream",
    "replay_entity_counts",
    "running_entity_counts_stream",
    "sliding_window_counts",
    "tumbling_window_counts",
    "watermark_delay_loss",
    "distinct_event_counts_stream",
    "resume_counts_after_stop",
    "take_over_counts_stream",
    "late_mentions_stream",
    "repair_late_counts_stream",
    "provisional_counts_stream",
]

_FIVE_MINUTES = Windowing(length=timedelta(minutes=5))
_CUTOVER_TIME = datetime(2025, 3, 5, tzinfo=UTC)


def build_on_time_mention_feed(spark: SparkSession, data_dir: str) -> ReplayTable:
    """Prepare the ``mentions`` table for replay in event-time order, so that no row is late."""
    return ReplayTable(Table(spark, data_dir, "mentions"), order_by=F.col("fetched_at"))


def run_counting_job(
    spark: SparkSession, data_dir: str, extractor: Extractor
) -> DataFrame:
    """Run the counting job over all article messages and return the published counts."""
    workspace = Workspace(spark, "count")
    broker = FolderBroker(spark, workspace.path("topics"))
    raw_fetched_at = F.from_json(decode_utf8("payload"), "fetched_at string")[
        "fetched_at"
    ]
    table = Table(spark, data_dir, "article_messages")
    replay(
        partial(counting.start_counting, extractor=extractor, broker=broker),
        workspace,
        ReplayTable(table, order_by=parse_fetch_time(raw_fetched_at), spread=True),
    )
    return _read_published_counts(broker)


def _read_published_counts(broker: FolderBroker) -> DataFrame:
    counts = decode_counts(broker.read(COUNTS_TOPIC), count_type="bigint")
    return counts.select(*COUNT_KEY, "mention_count")


def count_entities_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute closed-window counts from article messages using the dictionary extractor."""
    return run_counting_job(spark, data_dir, load_dictionary(spark, data_dir))


def count_entities_model_stream(
    spark: SparkSession, data_dir: str, load_model: ModelLoader = capitalized_runs
) -> DataFrame:
    """Run the counting job with a caller-supplied NER model applied inside the stream."""
    return run_counting_job(spark, data_dir, ModelExtractor(load_model))


def replay_entity_counts(
    spark: SparkSession, data_dir: str, windowing: Windowing = _FIVE_MINUTES
) -> DataFrame:
    """Recompute all counts from retained messages with new windows (5 minutes by default)."""
    output = VersionedTable(spark, Workspace(spark, "recount").path("counts"))
    messages = load_repartitioned(spark, data_dir, "article_messages")
    counting.recount(messages, load_dictionary(spark, data_dir), output, windowing)
    return output.read()


def running_entity_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish running counts without windows and return the latest count per entity and type."""
    workspace = Workspace(spark, "running-counts")
    broker = FolderBroker(spark, workspace.path("topics"))
    dictionary = load_dictionary(spark, data_dir)
    replay(
        partial(running.start_running_counts, extractor=dictionary, broker=broker),
        workspace,
        ReplayTable(Table(spark, data_dir, "article_messages"), spread=True),
    )
    updates = running.decode_running_counts(broker.read(RUNNING_COUNTS_TOPIC))
    return running.latest_running_counts(updates).select(
        "entity", "entity_type", "mention_count"
    )


def sliding_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions per entity and type in 2-minute windows that slide every minute."""
    return windows.count_by_window(load(spark, data_dir, "mentions"))


def tumbling_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions in 2-minute tumbling windows, with each entity's share of the window total."""
    return windows.compute_window_shares(load(spark, data_dir, "mentions"))


def watermark_delay_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many mentions each candidate watermark delay would drop."""
    return windows.measure_loss_by_delay(
        load(spark, data_dir, "mentions"), Workspace(spark, "delay-loss")
    )


def _read_stored_windows(workspace: Workspace) -> DataFrame:
    return workspace.spark.read.schema(WINDOW_COUNTS_SCHEMA).parquet(
        workspace.path("counts")
    )


def distinct_event_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute closed-window counts, deduplicating redelivered events."""
    workspace = Workspace(spark, "distinct-event-counts")
    path = workspace.path("counts")
    start_query = partial(
        counting.start_counting_mentions, path=path, once_per="event_id"
    )
    replay(start_query, workspace, build_on_time_mention_feed(spark, data_dir))
    return _read_stored_windows(workspace)


def resume_counts_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the query halfway with windows still open, restart it and return both runs' output."""
    workspace = Workspace(spark, "resume")
    batches = build_on_time_mention_feed(spark, data_dir).cut(
        2, workspace.path("input")
    )
    for num_batches in (max(len(batches) // 2, 1), None):
        query = counting.start_counting_mentions(
            batches.stream, workspace.path("counts"), create_replay_config(workspace)
        )
        feed_batches(query, batches, count=num_batches)
    return _read_stored_windows(workspace)


def take_over_counts_stream(
    spark: SparkSession,
    data_dir: str,
    old: Windowing = _FIVE_MINUTES,
    new: Windowing = Windowing(),
    stop: datetime = _CUTOVER_TIME,
) -> DataFrame:
    """Cut over to a job with a new window config, resuming after the first job's published counts.

    The first job counts mentions fetched before ``stop``. The second uses its own checkpoint,
    rereads those as retained input, then processes the rest. Returns both jobs' published counts.
    """
    workspace = Workspace(spark, "take-over")
    mentions = build_on_time_mention_feed(spark, data_dir)
    broker = FolderBroker(spark, workspace.path("topics"))
    is_pre_cutover = F.col("fetched_at") < stop
    pre_cutover = mentions.cut(1, workspace.path("early"), where=is_pre_cutover)
    feed_batches(
        counting.start_publishing_counts(
            pre_cutover.stream, broker, create_replay_config(workspace), old
        ),
        pre_cutover,
    )

    post_cutover = mentions.cut(2, workspace.path("rest"), where=~is_pre_cutover)
    config = create_replay_config(workspace, "new-checkpoint")
    retained = pre_cutover.stream.union(post_cutover.stream)
    after = counting.resume_point(spark, broker, config)
    feed_batches(
        counting.start_publishing_counts(retained, broker, config, new, after=after),
        post_cutover,
    )
    return _read_published_counts(broker)


def late_mentions_stream(
    spark: SparkSession, data_dir: str, every: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Compute closed-window counts, replaying mentions by arrival time in one batch per ``every``.

    Late rows are dropped from windows that have already closed. Each batch's late-row and
    missed-window counts are written to the ``lateness`` table alongside the window counts.
    """
    workspace = Workspace(spark, "late-mentions")
    mentions = load(spark, data_dir, "mentions").select(
        "fetched_at",
        "entity",
        "entity_type",
        period_number("arrived_at", every).alias("delivery"),
    )
    batches = ReplaySource(mentions, workspace.path("input"))
    query = counting.start_counting_mentions(
        batches.stream, workspace.path("counts"), create_replay_config(workspace)
    )
    feed_batches(query, batches)
    workspace.save(windows.measure_late_data_loss(mentions), "lateness")
    return _read_stored_windows(workspace)


def repair_late_counts_stream(
    spark: SparkSession, data_dir: str, every: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Count mentions in arrival order, store late ones separately, then backfill their counts.

    Mentions are replayed in one batch per ``every``. Returns the repaired table, with on-time and
    recovered counts for each closed window and entity.
    """
    workspace = Workspace(spark, "late-repair")
    mentions = load(spark, data_dir, "mentions")
    batched_mentions = mentions.withColumn(
        "delivery", period_number("arrived_at", every)
    )
    batches = ReplaySource(batched_mentions, workspace.path("input"))
    store = RepairableCounts(spark, workspace.path("counts"))
    feed_batches(store.start(batches.stream, create_replay_config(workspace)), batches)
    supervise(
        store.late.start_repair(
            RunConfig(workspace.path("repair-checkpoint"), drain=True)
        )
    )
    return store.read()


def provisional_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay several batches and return counts in which open windows are updated on each batch."""
    workspace = Workspace(spark, "provisional-counts")
    counts = counting.ProvisionalCounts(spark, workspace.path("counts"))
    replay(
        counts.start,
        workspace,
        build_on_time_mention_feed(spark, data_dir),
        deliveries=3,
    )
    return counts.read()
