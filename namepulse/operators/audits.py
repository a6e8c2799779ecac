"""Operational audits of the message broker, the count store and the gazetteer."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namepulse.functions.payloads import with_column_evaluated_once
from namepulse.functions.text import normalize_name, tokens
from namepulse.functions.times import (
    HOUR,
    floor_time,
    to_micros,
    parse_fetch_time,
    utc_day,
)
from namepulse.operators.article_messages import parse_articles
from namepulse.operators.dictionary import Dictionary
from namepulse.schemas import COUNT_KEY
from namepulse.settings import ENTITY_TYPES, Windowing


def publishing_lag(
    messages: DataFrame, limit: timedelta = Windowing().delay
) -> DataFrame:
    """Summarize the fetch-to-broker lag in seconds, per topic partition and arrival hour.

    ``over_limit`` counts the messages whose lag exceeds ``limit``. It defaults to the counting
    job's allowed lateness, so these messages are at risk of being dropped as late data.
    """
    parsed = parse_articles(messages, ["fetched_at"])
    fetched_at = parse_fetch_time(F.col("article.fetched_at"))
    with_lag = with_column_evaluated_once(
        parsed, "lag", F.unix_micros("arrived_at") - F.unix_micros(fetched_at)
    )
    lag = F.col("lag")
    exact_sum = F.sum(lag.cast("decimal(28,0)")).cast("double")
    return (
        with_lag.filter(lag.isNotNull())
        .groupBy("partition_no", floor_time("arrived_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("messages"),
            (exact_sum / F.count("*") / 1_000_000).alias("mean_lag"),
            (F.max(lag) / 1_000_000).alias("max_lag"),
            F.count_if(lag > to_micros(limit)).alias("over_limit"),
        )
    )


def reconcile_counts(published: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare published counts with stored counts, summarized by the day of ``window_start``.

    Each side is deduplicated to the latest emission per window and entity, with ties going to the
    larger count.
    """
    emission = F.struct("emitted_at", "mention_count")

    def select_emissions(counts: DataFrame, name: str) -> DataFrame:
        return counts.dropna(subset=[*COUNT_KEY, "mention_count"]).select(
            *COUNT_KEY, emission.alias(name)
        )

    combined = select_emissions(published, "sent").unionByName(
        select_emissions(stored, "kept"), allowMissingColumns=True
    )
    published_count = F.col("sent")
    stored_count = F.col("kept")
    return (
        combined.groupBy(*COUNT_KEY)
        .agg(*(F.max(name)["mention_count"].alias(name) for name in ("sent", "kept")))
        .groupBy(utc_day("window_start").alias("day"))
        .agg(
            F.count_if(published_count == stored_count).alias("agreeing"),
            F.count_if(published_count != stored_count).alias("differing"),
            F.count_if(stored_count.isNull()).alias("published_only"),
            F.count_if(published_count.isNull()).alias("stored_only"),
        )
    )


def gazetteer_problems(gazetteer: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Return one row per distinct gazetteer entry and ``problem``. Valid entries are omitted.

    * ``no_tokens`` and ``uncounted_type``: the entry can never match.
    * ``several_types``: the same tokens are also listed under another type.
    * ``several_spellings``: the same tokens are also listed as another name, e.g. "AT&T", "at t".
    * ``contains_name``: the entry contains a shorter listed name.

    The last three cause a single mention to increment more than one count.
    """
    token_count = F.coalesce(F.array_size(tokens("surface")), F.lit(0))
    entries = gazetteer.select(
        "surface", "entity_type", token_count.alias("length")
    ).distinct()
    entity = F.col("entity")
    entity_type = F.col("entity_type")
    listed_type = F.col("listed_type")
    length = F.col("length")
    is_supported_type = entity_type.isin(*ENTITY_TYPES).eqNullSafe(True)
    entry_checks = F.array(
        F.when(length == 0, "no_tokens"), F.when(~is_supported_type, "uncounted_type")
    )

    # Running the extractor on each entry's own text finds every entity a mention of it would match.
    supported_entries = entries.filter(is_supported_type).select(
        "surface",
        entity_type.alias("listed_type"),
        "length",
        F.col("surface").alias("content"),
    )
    is_full_match = F.col("token_count") == length
    overlap_checks = F.array(
        F.when(is_full_match & (entity_type != listed_type), "several_types"),
        F.when(
            is_full_match & (entity != normalize_name("surface")), "several_spellings"
        ),
        F.when(~is_full_match, "contains_name"),
    )
    overlap_problems = dictionary.matches(supported_entries).select(
        "surface", listed_type, F.explode(overlap_checks)
    )
    entry_problems = entries.select(
        "surface", entity_type, F.explode(entry_checks).alias("problem")
    )
    return (
        entry_problems.union(overlap_problems)
        .filter(F.col("problem").isNotNull())
        .distinct()
    )
