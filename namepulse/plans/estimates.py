"""Jobs that compute approximate aggregates with known error bounds from fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namepulse.operators import sketches
from namepulse.sources.tables import Table, load
from namepulse.sources.workspace import Workspace
from namepulse.streaming.leaders import HeavyHitters
from namepulse.streaming.replay import ReplayTable, replay

__all__ = [
    "approx_heavy_entities_stream",
    "approx_distinct_entities",
    "approx_story_reach",
    "approx_emission_delay",
]


def approx_heavy_entities_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities with at least 0.2% of the stream's mentions, using 2,000 counters."""
    workspace = Workspace(spark, "heavy-names")
    heavy_hitters = HeavyHitters(spark, workspace.path("summary"))
    replay(
        heavy_hitters.start, workspace, ReplayTable(Table(spark, data_dir, "mentions"))
    )
    return heavy_hitters.read()


def approx_distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly, daily and overall distinct entity counts from stored hourly sketches."""
    hourly_sketches = sketches.build_hourly_entity_sketches(
        load(spark, data_dir, "mentions")
    )
    stored_sketches = Workspace(spark, "name-sketches").save(hourly_sketches, "hourly")
    return sketches.estimate_distinct_entities(stored_sketches)


def approx_story_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stories per entity without first deduplicating re-polled articles."""
    return sketches.estimate_distinct_stories(load(spark, data_dir, "mentions"))


def approx_emission_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the delay between window end and count emission."""
    return sketches.compute_emission_delay_percentiles(
        load(spark, data_dir, "stored_counts")
    )
