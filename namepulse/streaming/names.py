"""Per-entity streaming jobs: first-seen detection and sessionization of mentions into episodes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from namepulse.functions.times import to_interval_string
from namepulse.sources.tables import append_batch
from namepulse.streaming.runner import RunConfig, start_foreach_batch, start_table_sink

ANNOUNCEMENTS_SCHEMA = "entity string, entity_type string, event_id string, fetched_at timestamp, arrived_at timestamp"
EPISODES_SCHEMA = (
    "entity string, first_seen timestamp, last_seen timestamp, mention_count bigint"
)


def start_announcing(mentions: DataFrame, path: str, run: RunConfig) -> StreamingQuery:
    """Append each (entity, entity type) pair to ``path`` once, with its earliest-arriving mention.

    ``dropDuplicates`` would keep an arbitrary mention from the entity's first micro-batch. Instead,
    the state holds the minimum, and an entity is new while all its mentions belong to one batch.
    Batches are identified by their timestamps, which need not be monotonic and are stable on retry.
    """
    sort_key = F.struct("arrived_at", "fetched_at", "event_id")
    in_single_batch = F.min("batch_time") == F.max("batch_time")
    new_entities = (
        mentions.withColumn("batch_time", F.current_timestamp())
        .groupBy("entity", "entity_type")
        .agg(F.min(sort_key).alias("first"), in_single_batch.alias("is_new"))
        .filter("is_new")
        .select(
            "entity",
            "entity_type",
            "first.event_id",
            "first.fetched_at",
            "first.arrived_at",
        )
    )

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        append_batch(batch_df, path, batch)

    return start_foreach_batch(
        new_entities, write_batch, run, {"job": "new names"}, "update", cached=False
    )


def start_episodes(
    mentions: DataFrame,
    path: str,
    run: RunConfig,
    gap: timedelta = timedelta(minutes=2),
    delay: timedelta = timedelta(minutes=2),
) -> StreamingQuery:
    """Append each finalized episode: a per-entity session window with inactivity gap ``gap``."""
    episodes = (
        mentions.withWatermark("fetched_at", to_interval_string(delay))
        .groupBy(F.session_window("fetched_at", to_interval_string(gap)), "entity")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.count("*").alias("mention_count"),
        )
        .drop("session_window")
    )
    return start_table_sink(
        episodes, path, run, {"job": "episodes", "gap": gap, "delay": delay}
    )
