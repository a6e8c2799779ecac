"""Entity trend reports: totals, mention volume, rankings, bursts and first mentions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namepulse.operators import trends
from namepulse.operators.windows import get_trailing_top_entities
from namepulse.plans.counting import build_on_time_mention_feed
from namepulse.sources.tables import Table, load, load_repartitioned, read_batches
from namepulse.sources.workspace import Workspace
from namepulse.streaming import leaders, names
from namepulse.streaming.replay import ReplayTable, replay

__all__ = [
    "entity_totals",
    "mention_rollup",
    "trending_entities",
    "entity_bursts",
    "trailing_hour_leaders",
    "ambiguous_names",
    "repoll_inflation",
    "top_entities_by_category",
    "leader_stories",
    "window_leaders_stream",
    "new_entities_stream",
    "entity_episodes_stream",
]


def entity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions, events and stories per entity, without double counting across windows."""
    return trends.compute_entity_totals(load(spark, data_dir, "mentions"))


def mention_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up mention volume by hour, by day and overall, with exact distinct counts."""
    return trends.compute_volume_rollup(load(spark, data_dir, "mentions"))


def trending_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top ten entities by increase in mentions over the previous hour."""
    return trends.find_trending_entities(load(spark, data_dir, "mentions"))


def entity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect minutes in which an entity's mentions spike above the preceding hour's baseline."""
    return trends.detect_bursts(load(spark, data_dir, "mentions"))


def trailing_hour_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing hour's top ten entities at each minute, reproducing the live chart."""
    return get_trailing_top_entities(load(spark, data_dir, "mentions"))


def ambiguous_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names with multiple entity types, which the ranking silently merges."""
    return trends.find_ambiguous_entities(load(spark, data_dir, "mentions"))


def repoll_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top ten by raw mentions and by distinct stories to measure re-polling bias."""
    mentions_df = load(spark, data_dir, "mentions")
    return trends.compare_mention_and_story_ranks(
        mentions_df, Workspace(spark, "repoll-inflation")
    )


def top_entities_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most mentioned entities for each source and category."""
    model_outputs_df = load_repartitioned(spark, data_dir, "model_outputs")
    return trends.get_top_entities_by_category(
        load(spark, data_dir, "articles"), model_outputs_df
    )


def leader_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three stories with the most mentions for each of the top ten entities."""
    return trends.get_top_entity_stories(
        load(spark, data_dir, "articles"),
        load_repartitioned(spark, data_dir, "model_outputs"),
        Workspace(spark, "leader-stories"),
    )


def window_leaders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the top ten entities for each sliding window when it closes."""
    workspace = Workspace(spark, "window-leaders")
    path = workspace.path("leaders")
    replay(
        partial(leaders.start_window_leaders, path=path),
        workspace,
        build_on_time_mention_feed(spark, data_dir),
    )
    return read_batches(spark, path, leaders.WINDOW_TOP_N_SCHEMA)


def new_entities_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the first mention, by arrival time, of each entity and entity type."""
    workspace = Workspace(spark, "new-names")
    path = workspace.path("announcements")
    mention_feed = ReplayTable(
        Table(spark, data_dir, "mentions"), order_by=F.col("arrived_at")
    )
    replay(partial(names.start_announcing, path=path), workspace, mention_feed)
    return read_batches(spark, path, names.ANNOUNCEMENTS_SCHEMA)


def entity_episodes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each entity's mentions using a two-minute inactivity gap."""
    workspace = Workspace(spark, "episodes")
    path = workspace.path("episodes")
    replay(
        partial(names.start_episodes, path=path),
        workspace,
        build_on_time_mention_feed(spark, data_dir),
    )
    return spark.read.schema(names.EPISODES_SCHEMA).parquet(path)
