"""Mention reports: totals, volume over time, trending entities and top-entity breakdowns.

Window functions here run over counts aggregated by entity and period, never over raw mentions, so
even the most frequent entity's window partition has at most one row per period.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namepulse.functions.times import (
    HOUR,
    MINUTE,
    hour_text,
    period_number,
    period_start,
    utc_day,
)
from namepulse.operators.ranking import (
    get_top_rows,
    get_top_rows_per_group,
    with_exact_rank,
)
from namepulse.operators.recognizer import extract_event_mentions
from namepulse.settings import TOP_N
from namepulse.sources.workspace import Workspace

# Target number of mentions per partition in the rollup.
ROLLUP_ROWS = 200_000


def compute_entity_totals(mentions: DataFrame) -> DataFrame:
    """Count mentions, distinct events and stories per entity and type, with first and last seen."""
    return mentions.groupBy("entity", "entity_type").agg(
        F.count("*").alias("mention_count"),
        F.count_distinct("event_id").alias("events"),
        F.count_distinct("story_id").alias("stories"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def get_enclosing_periods(hour: Column) -> Column:
    """Map an hour index to ``(grain, first_hour)`` structs for its hour, its day and all time."""
    first_hours = {"hour": hour, "day": hour - F.pmod(hour, F.lit(24)), "all": F.lit(0)}
    return F.array(
        *(
            F.struct(
                F.lit(grain).alias("grain"),
                first_hour.cast("bigint").alias("first_hour"),
            )
            for grain, first_hour in first_hours.items()
        )
    )


def format_period_label() -> Column:
    """Format a ``get_enclosing_periods`` row as ``2025-03-04T06``, ``2025-03-04`` or ``all``."""
    start = period_start(F.col("first_hour"), HOUR)
    grain = F.col("grain")
    return (
        F.when(grain == "hour", hour_text(start))
        .when(grain == "day", utc_day(start).cast("string"))
        .otherwise("all")
        .alias("period")
    )


def compute_volume_rollup(mentions: DataFrame) -> DataFrame:
    """Count mentions, distinct entities and events per hour, day and overall, by type and ``ALL``.

    Each distinct count is pre-aggregated to one row per key, hour and type. Repartitioning by key
    lets the six-fold expansion be deduplicated within each partition, without a shuffle. The input
    is counted first so that the number of partitions grows with the data instead of their size.
    """
    group_cols = ["grain", "first_hour", "entity_type"]
    parallelism = mentions.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(mentions.count() / ROLLUP_ROWS))

    def aggregate_by_key(key_col: str) -> DataFrame:
        hour = period_number("fetched_at", HOUR).alias("hour")
        rollup_types = F.array(F.col("entity_type"), F.lit(None))
        return (
            mentions.groupBy(key_col, hour, "entity_type")
            .count()
            .repartition(num_partitions, key_col)
            .select("*", F.inline(get_enclosing_periods(F.col("hour"))))
            .withColumn("entity_type", F.explode(rollup_types))
            .groupBy(key_col, *group_cols)
            .agg(F.sum("count").alias("count"))
            .select(*group_cols, "count", F.lit(key_col).alias("counted"))
        )

    is_entity_row = F.col("counted") == "entity"
    return (
        aggregate_by_key("entity")
        .union(aggregate_by_key("event_id"))
        .groupBy(*group_cols)
        .agg(
            F.sum(F.when(is_entity_row, F.col("count"))).alias("mention_count"),
            F.count_if(is_entity_row).alias("entities"),
            F.count_if(~is_entity_row).alias("events"),
        )
        .select(
            "grain",
            format_period_label(),
            F.coalesce("entity_type", F.lit("ALL")).alias("entity_type"),
            "mention_count",
            "entities",
            "events",
        )
    )


def find_trending_entities(mentions: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return each hour's top ``n`` entities by gain in mentions over the previous clock hour."""
    hourly = mentions.groupBy(
        "entity", period_number("fetched_at", HOUR).alias("hour")
    ).agg(F.count("*").alias("mention_count"))
    previous_hour_window = (
        Window.partitionBy("entity").orderBy("hour").rangeBetween(-1, -1)
    )
    previous_count = F.coalesce(
        F.sum("mention_count").over(previous_hour_window), F.lit(0)
    )
    gains = (
        hourly.withColumn("previous_count", previous_count)
        .withColumn("gain", F.col("mention_count") - F.col("previous_count"))
        .filter(F.col("gain") > 0)
    )
    return get_top_rows_per_group(gains, ["hour"], "gain", n).select(
        period_start(F.col("hour"), HOUR).alias("hour_start"),
        "rank",
        "entity",
        "mention_count",
        "previous_count",
        "gain",
    )


def detect_bursts(
    mentions: DataFrame,
    baseline_minutes: int = 60,
    min_count: int = 10,
    num_stddevs: int = 3,
) -> DataFrame:
    """Find minutes where an entity's count exceeds its baseline mean + ``num_stddevs`` * stddev.

    Minutes without mentions count as 0 in the baseline, so rolling sums suffice and no gap filling
    is needed. The comparison is scaled to integers so that rounding cannot affect the result.
    """
    minute = period_number("fetched_at", MINUTE).alias("minute")
    minute_counts = mentions.groupBy("entity", minute).agg(
        F.count("*").alias("mention_count")
    )
    count = F.col("mention_count").cast("decimal(18,0)")
    baseline = (
        Window.partitionBy("entity")
        .orderBy("minute")
        .rangeBetween(-baseline_minutes, -1)
    )
    rolling_sums = minute_counts.withColumns(
        {
            "sum": F.coalesce(F.sum("mention_count").over(baseline), F.lit(0)),
            "squares": F.coalesce(F.sum(count * count).over(baseline), F.lit(0)),
        }
    )
    baseline_sum = F.col("sum").cast("decimal(18,0)")
    excess = count * baseline_minutes - baseline_sum
    scaled_variance = F.col("squares") * baseline_minutes - baseline_sum * baseline_sum
    return rolling_sums.filter(
        (count >= min_count)
        & (excess > 0)
        & (excess * excess > scaled_variance * num_stddevs**2)
    ).select(
        "entity",
        period_start(F.col("minute"), MINUTE).alias("minute_start"),
        "mention_count",
        (F.col("sum") / baseline_minutes).alias("baseline_mean"),
        (F.sqrt(scaled_variance) / baseline_minutes).alias("baseline_sd"),
    )


def find_ambiguous_entities(mentions: DataFrame) -> DataFrame:
    """Find entities with multiple types, with their most common type and mixed-type event count."""
    type_counts = mentions.groupBy("entity", "entity_type").count()
    ambiguous = (
        type_counts.groupBy("entity")
        .agg(
            F.sort_array(F.collect_list("entity_type")).alias("types"),
            F.sum("count").alias("mention_count"),
            F.min(F.struct((-F.col("count")).alias("most_first"), "entity_type")).alias(
                "main"
            ),
        )
        .filter(F.size("types") > 1)
    )
    mixed_event_counts = (
        mentions.groupBy("entity", "event_id")
        .agg((F.min("entity_type") != F.max("entity_type")).alias("mixed"))
        .filter("mixed")
        .groupBy("entity")
        .agg(F.count("*").alias("mixed_events"))
    )
    return ambiguous.join(mixed_event_counts, "entity", "left").select(
        "entity",
        F.array_join("types", ",").alias("entity_types"),
        "mention_count",
        F.col("main.entity_type").alias("main_type"),
        (-F.col("main.most_first") / F.col("mention_count")).alias("main_share"),
        F.coalesce("mixed_events", F.lit(0)).alias("mixed_events"),
    )


def compare_mention_and_story_ranks(
    mentions: DataFrame, workspace: Workspace, n: int = TOP_N
) -> DataFrame:
    """Return entities in the top ``n`` by raw mentions or by distinct stories, with both ranks."""
    totals = workspace.save(
        mentions.filter(F.col("story_id").isNotNull())
        .groupBy("entity")
        .agg(
            F.count("*").alias("mention_count"),
            F.count_distinct("story_id").alias("stories"),
        )
    )
    top_rows = get_top_rows(totals, "mention_count", n).union(
        get_top_rows(totals, "stories", n)
    )
    entities = top_rows.drop("rank").distinct()
    entities = with_exact_rank(
        F.broadcast(entities), totals, "mention_count", "mention_rank"
    )
    entities = with_exact_rank(F.broadcast(entities), totals, "stories", "story_rank")
    return entities.withColumn("inflation", F.col("mention_count") / F.col("stories"))


def get_top_entities_by_category(
    articles: DataFrame, ner_results: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Return the ``n`` most frequently recognized entities for each source and category."""
    keys = ["source", "category"]
    events = articles.select("event_id", *keys).distinct()
    mentions = extract_event_mentions(ner_results).join(events, "event_id")
    totals = mentions.groupBy(*keys, "entity").agg(F.count("*").alias("total"))
    return get_top_rows_per_group(totals, keys, "total", n).select(
        *keys, "rank", "entity", "total"
    )


def get_top_entity_stories(
    articles: DataFrame,
    ner_results: DataFrame,
    workspace: Workspace,
    n: int = TOP_N,
    max_stories: int = 3,
) -> DataFrame:
    """Return the URLs that mention each top ``n`` entity most, with their latest headlines."""
    event_ids = articles.select("event_id").distinct()
    mentions = workspace.save(
        extract_event_mentions(ner_results).join(event_ids, "event_id", "left_semi")
    )
    top_entities = get_top_rows(mentions.groupBy("entity").count(), "count", n).select(
        "entity"
    )
    events = articles.select("event_id", "url", "fetched_at", "headline").distinct()
    latest_event = F.min(F.struct(-F.unix_micros("fetched_at"), "event_id", "headline"))
    story_counts = (
        mentions.join(F.broadcast(top_entities), "entity")
        .join(events, "event_id")
        .groupBy("entity", "url")
        .agg(
            F.count("*").alias("mention_count"),
            latest_event["headline"].alias("headline"),
        )
    )
    return get_top_rows_per_group(
        story_counts, ["entity"], "mention_count", max_stories, ["url"]
    ).select(
        "entity", F.col("rank").alias("story_rank"), "url", "mention_count", "headline"
    )
