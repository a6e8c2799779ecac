"""Approximate aggregations using fixed-size sketches, for metrics that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namepulse.functions.times import HOUR, floor_time, period_number, utc_day
from namepulse.operators.trends import get_enclosing_periods, format_period_label

# HyperLogLog with 2**14 registers has a standard error of 0.8% and takes at most 16 KB.
_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1/accuracy.
_QUANTILE_ACCURACY = 2000


def build_hourly_entity_sketches(mentions: DataFrame) -> DataFrame:
    """Return a mergeable HLL ``sketch`` of the entities and an exact ``mention_count`` per hour."""
    # Hash first so that an empty entity is counted too; the sketch ignores empty strings.
    return mentions.groupBy(floor_time("fetched_at", HOUR).alias("hour")).agg(
        F.hll_sketch_agg(F.xxhash64("entity"), _REGISTER_BITS).alias("sketch"),
        F.count("*").alias("mention_count"),
    )


def estimate_distinct_entities(sketches: DataFrame) -> DataFrame:
    """Estimate distinct entities per hour, per day and overall, without rescanning the mentions."""
    return (
        sketches.select(
            "*", F.inline(get_enclosing_periods(period_number("hour", HOUR)))
        )
        .groupBy("grain", format_period_label())
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("entities"),
            F.sum("mention_count").alias("mention_count"),
        )
    )


def estimate_distinct_stories(mentions: DataFrame) -> DataFrame:
    """Estimate distinct stories per entity and type in one shuffle. Small counts are exact."""
    return (
        mentions.filter(F.col("story_id").isNotNull())
        .groupBy("entity", "entity_type")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("story_id", _REGISTER_BITS)).alias(
                "stories"
            ),
            F.count("*").alias("mention_count"),
        )
    )


def compute_emission_delay_percentiles(counts: DataFrame) -> DataFrame:
    """Compute percentiles of the delay in seconds from window end to emission, per emission day."""
    delay = (F.unix_micros("emitted_at") - F.unix_micros("window_end")) / 1_000_000
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        delay, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        counts.dropna(subset=["window_end", "emitted_at"])
        .groupBy(utc_day("emitted_at").alias("day"))
        .agg(
            F.count("*").alias("records"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
            F.max(delay).alias("max_delay"),
        )
    )


def merge_heavy_hitters(counts: DataFrame, num_counters: int) -> DataFrame:
    """Reduce ``entity`` and ``estimate`` rows to a Misra-Gries summary of size ``num_counters``.

    The input may mix earlier summaries and exact counts. Regardless of merge order, an estimate
    never overcounts, and undercounts by at most N / (num_counters + 1) after N mentions (Agarwal
    et al., "Mergeable Summaries", 2012).
    """
    totals = counts.groupBy("entity").agg(F.sum("estimate").alias("estimate"))
    top_entities = totals.orderBy(F.desc("estimate"), "entity").limit(num_counters + 1)
    collected = top_entities.agg(
        F.collect_list(F.struct("entity", "estimate")).alias("rows")
    )
    decrement = F.when(
        F.size("rows") > num_counters, F.array_min("rows.estimate")
    ).otherwise(0)
    return (
        collected.withColumn("overflow", decrement)
        .select("overflow", F.inline("rows"))
        .select("entity", (F.col("estimate") - F.col("overflow")).alias("estimate"))
        .filter(F.col("estimate") > 0)
    )
