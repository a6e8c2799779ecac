"""Operators on stories: groups of events that share a URL because polls repeat the same article."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namepulse.functions.payloads import to_json_line
from namepulse.functions.times import to_micros, period_number
from namepulse.operators.ordered import RangePartitionedRows
from namepulse.sources.workspace import Workspace

_EVENT_ORDER = ("fetched_at", "event_id")


def get_first_events(articles: DataFrame) -> DataFrame:
    """Return the earliest event for each URL.

    Uses an aggregation instead of a window function, so duplicates are reduced map-side and a URL
    that appears in every poll does not cause skew.
    """
    other_cols = [
        name for name in articles.columns if name not in ("url", *_EVENT_ORDER)
    ]
    earliest = articles.groupBy("url").agg(
        F.min(F.struct(*_EVENT_ORDER, *other_cols)).alias("first")
    )
    return earliest.select("url", "first.*").select(*articles.columns)


def get_first_events_with_counts(articles: DataFrame) -> DataFrame:
    """Return ``get_first_events`` with each URL's distinct event count in ``copies``."""
    event_counts = articles.groupBy("url").agg(
        F.count_distinct("event_id").alias("copies")
    )
    return get_first_events(articles).join(event_counts, "url")


def build_text_versions(articles: DataFrame, workspace: Workspace) -> DataFrame:
    """Build each story's text history (SCD type 2), with validity periods and versions from 1.

    Texts are compared by SHA-256, so bodies are not shuffled.
    """
    digest = F.unhex(F.sha2(to_json_line("headline", "body"), 256)).alias("text")
    events = articles.select("url", *_EVENT_ORDER, "headline", digest).distinct()
    is_changed = (~F.col("text").eqNullSafe(F.col("previous_text"))).cast("int")
    versioned_events = (
        RangePartitionedRows.of(events, workspace, _EVENT_ORDER, keys=["url"])
        .with_previous("previous_text", "text")
        .with_earlier_sum("versions_before", is_changed)
        .rows.withColumn(
            "version_no", (F.col("versions_before") + is_changed).cast("int")
        )
    )
    versions = versioned_events.groupBy("url", "version_no").agg(
        F.min("headline").alias("headline"),
        F.min("fetched_at").alias("valid_from"),
        F.count("*").alias("events"),
    )
    # Emulate lead(): also emit each version under the previous version number to set its valid_to.
    is_original = F.col("back") == 0
    return (
        versions.withColumn("back", F.explode(F.lit([0, 1])))
        .groupBy("url", (F.col("version_no") - F.col("back")).alias("version_no"))
        .agg(
            F.min(F.when(is_original, F.col("headline"))).alias("headline"),
            F.min(F.when(is_original, F.col("valid_from"))).alias("valid_from"),
            F.min(F.when(~is_original, F.col("valid_from"))).alias("valid_to"),
            F.min(F.when(is_original, F.col("events"))).alias("events"),
        )
        .filter(F.col("version_no") > 0)
    )


def find_session_starts(
    articles: DataFrame, last_seen: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the events with no earlier event for the same URL within ``gap``.

    ``last_seen`` has the ``url`` and ``fetched_at`` of events from earlier deliveries. Events are
    bucketed into periods of length ``gap``. Only a URL's first event in a period can start a
    session, and only the previous period can rule it out, so two aggregations replace a sort.
    """
    other_cols = [
        name for name in articles.columns if name not in ("url", *_EVENT_ORDER)
    ]
    events = articles.select(
        "url", "fetched_at", F.struct(*_EVENT_ORDER, *other_cols).alias("event")
    )
    events = events.unionByName(
        last_seen.select("url", "fetched_at"), allowMissingColumns=True
    )
    periods = events.groupBy(
        "url", period_number("fetched_at", gap).alias("period")
    ).agg(
        F.min("event").alias("first"),
        F.max("fetched_at").alias("newest"),
        F.bool_or(F.col("event").isNull()).alias("seen"),
    )
    is_original = F.col("ahead") == 0
    candidates = (
        periods.withColumn("ahead", F.explode(F.lit([0, 1])))
        .groupBy("url", F.col("period") + F.col("ahead"))
        .agg(
            F.min(F.when(is_original & ~F.col("seen"), F.col("first"))).alias("first"),
            F.max(F.when(~is_original, F.col("newest"))).alias("before"),
        )
    )
    idle_micros = F.unix_micros("first.fetched_at") - F.unix_micros("before")
    is_session_start = F.col("first").isNotNull() & F.coalesce(
        idle_micros > to_micros(gap), F.lit(True)
    )
    return (
        candidates.filter(is_session_start)
        .select("url", "first.*")
        .select(*articles.columns)
    )


def to_story_rows(articles: DataFrame) -> DataFrame:
    """Convert each event to a single-event story row for ``combine_story_rows`` to aggregate."""
    return articles.select(
        "url",
        F.col("fetched_at").alias("first_seen"),
        F.col("fetched_at").alias("last_seen"),
        F.lit(1).cast("bigint").alias("deliveries"),
        "event_id",
        "headline",
        "body",
        "category",
    )


def combine_story_rows(rows: DataFrame) -> DataFrame:
    """Aggregate to one row per URL with the latest text. Commutative and associative."""
    content_cols = ["event_id", "headline", "body", "category"]
    combined = rows.groupBy("url").agg(
        F.min("first_seen").alias("first_seen"),
        F.sum("deliveries").alias("deliveries"),
        F.max(F.struct("last_seen", *content_cols)).alias("newest"),
    )
    return combined.select(
        "url",
        "first_seen",
        "newest.last_seen",
        "deliveries",
        *(f"newest.{name}" for name in content_cols),
    )
