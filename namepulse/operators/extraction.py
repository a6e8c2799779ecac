"""Entity extraction from archived articles, and extractor evaluation."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namepulse.functions.text import article_content, has_text, normalize_name
from namepulse.functions.times import HOUR, floor_time
from namepulse.operators.dictionary import Dictionary
from namepulse.operators.recognizer import (
    get_recognized_event_ids,
    extract_event_mentions,
    is_entity_span,
    name_spans,
    extract_span_mentions,
)
from namepulse.operators.spans import remove_overlapping_spans
from namepulse.settings import ENTITY_TYPES, MAX_TEXT_CHARS

_MENTION_KEY = ["event_id", "entity", "entity_type"]


class Extractor(Protocol):
    """Interface the counting jobs require of a dictionary, custom model or trained tagger."""

    def mentions(self, texts: DataFrame) -> DataFrame:
        """Replace ``content`` with ``entity`` and ``entity_type``, deduplicated per text."""


def select_article_texts(
    articles: DataFrame, *passthrough_cols: str, max_chars: int | None = MAX_TEXT_CHARS
) -> DataFrame:
    """Select ``passthrough_cols`` and the ``content`` column that extractors take as input."""
    return articles.select(
        *passthrough_cols, article_content(max_chars).alias("content")
    )


def truncate_article_texts(
    articles: DataFrame, max_chars: int = MAX_TEXT_CHARS
) -> DataFrame:
    """Return the truncated content and original length of each event that has text."""
    full_text = article_content(None)
    return (
        articles.filter(has_text(full_text))
        .select(
            "event_id",
            article_content(max_chars).alias("content"),
            F.length(full_text).alias("full_length"),
        )
        .distinct()
        .withColumn("truncated", F.col("full_length") > max_chars)
    )


def extract_article_mentions(
    articles: DataFrame, extractor: Extractor, max_chars: int | None = MAX_TEXT_CHARS
) -> DataFrame:
    """Return each event's distinct entities, deduplicating after matching when rows are small."""
    texts = select_article_texts(
        articles, "event_id", "fetched_at", max_chars=max_chars
    )
    return extractor.mentions(texts).distinct()


def find_longest_matches(
    articles: DataFrame, dictionary: Dictionary, max_chars: int | None = MAX_TEXT_CHARS
) -> DataFrame:
    """Return non-overlapping matches, selected greedily in leftmost-longest order."""
    matches = dictionary.matches(
        select_article_texts(articles, "event_id", max_chars=max_chars)
    )
    match = F.struct(
        "first_token",
        (-F.col("token_count")).alias("longest_first"),
        "token_count",
        "phrase",
        "entity_type",
    )
    # The collected set is bounded by the text length, however many duplicates the event has.
    per_event = matches.groupBy("event_id").agg(
        F.sort_array(F.collect_set(match)).alias("matches")
    )
    longest_matches = per_event.select(
        "*", F.explode(remove_overlapping_spans(F.col("matches"))).alias("match")
    )
    same_phrase = F.filter(
        "matches", lambda other: other["phrase"] == F.col("match.phrase")
    )
    types = F.sort_array(F.array_distinct(same_phrase["entity_type"]))
    return longest_matches.select(
        "event_id",
        "match.first_token",
        "match.token_count",
        "match.phrase",
        F.array_join(types, ",").alias("entity_types"),
    )


def measure_truncation_loss(
    articles: DataFrame, dictionary: Dictionary, max_chars: int = MAX_TEXT_CHARS
) -> DataFrame:
    """Count, per affected entity, the events that mention it and those lost to truncation."""
    texts = select_article_texts(articles, "event_id", max_chars=None)
    exceeds_limit = F.length("content") > max_chars
    # A text within the limit is searched once, as its full and truncated versions are identical.
    versions = F.when(exceeds_limit, F.lit(["full", "bounded"])).otherwise(
        F.lit(["both"])
    )
    version = F.col("version")
    truncated_content = F.when(
        version == "bounded", F.substring("content", 1, max_chars)
    )
    texts = texts.withColumn("version", F.explode(versions)).withColumn(
        "content", F.coalesce(truncated_content, "content")
    )
    return (
        dictionary.matches(texts)
        .groupBy(*_MENTION_KEY)
        .agg(
            F.bool_or(version != "bounded").alias("in_full"),
            F.bool_or(version != "full").alias("in_bounded"),
        )
        .filter("in_full")
        .groupBy("entity", "entity_type")
        .agg(
            F.count("*").alias("full_events"),
            F.count_if(~F.col("in_bounded")).alias("lost_events"),
        )
        .filter(F.col("lost_events") > 0)
    )


def spellings(predictions: DataFrame) -> DataFrame:
    """Return each entity's span count, number of raw spellings and most frequent spelling."""
    spelling_counts = (
        name_spans(predictions).groupBy("span_text").agg(F.count("*").alias("spans"))
    )
    most_frequent = F.min(F.struct(-F.col("spans"), "span_text"))["span_text"]
    return spelling_counts.groupBy(normalize_name("span_text").alias("entity")).agg(
        F.sum("spans").alias("spans"),
        F.count("*").alias("spellings"),
        most_frequent.alias("top_spelling"),
    )


def summarize_recognizer_health(
    articles: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Count events per hour by outcome: no prediction, only failures, entities or no entities."""
    succeeded = F.col("failure").isNull()
    has_entities = succeeded & F.exists(
        "spans", lambda span: is_entity_span(span)
    ).eqNullSafe(True)
    outcomes = predictions.groupBy("event_id").agg(
        F.bool_or(succeeded).alias("succeeded"), F.bool_or(has_entities).alias("named")
    )
    events = articles.select(
        "event_id", floor_time("fetched_at", HOUR).alias("hour_start")
    )
    return (
        events.distinct()
        .join(outcomes, "event_id", "left")
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("succeeded").isNull()).alias("unanswered"),
            F.count_if(~F.col("succeeded")).alias("failed"),
            F.count_if("named").alias("with_names"),
            F.count_if(F.col("succeeded") & ~F.col("named")).alias("without_names"),
        )
    )


def compute_agreement(
    actual: DataFrame,
    expected: DataFrame,
    key_cols: list[str],
    within: DataFrame | None = None,
) -> DataFrame:
    """Count, per entity type, the distinct keys that are ``agreed``, ``extra`` or ``missed``.

    If ``within`` is given, only keys that match one of its rows are compared.
    """
    group_cols = [*key_cols, "entity_type"]
    combined = actual.select(*group_cols, F.lit(True).alias("found"))
    combined = combined.union(expected.select(*group_cols, F.lit(False)))
    presence_flags = combined.groupBy(*group_cols).agg(
        F.bool_or("found").alias("found"), F.bool_or(~F.col("found")).alias("expected")
    )
    if within is not None:
        presence_flags = presence_flags.join(within, within.columns, "left_semi")
    all_types = F.explode(F.lit(list(ENTITY_TYPES))).alias("entity_type")
    in_actual = F.col("found")
    in_expected = F.col("expected")
    return (
        presence_flags.unionByName(
            actual.sparkSession.range(1).select(all_types), allowMissingColumns=True
        )
        .groupBy("entity_type")
        .agg(
            F.count_if(in_actual & in_expected).alias("agreed"),
            F.count_if(in_actual & ~in_expected).alias("extra"),
            F.count_if(~in_actual & in_expected).alias("missed"),
        )
    )


def compute_recognizer_agreement(
    mentions: DataFrame, articles: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Run ``compute_agreement`` for ``mentions`` on the articles with a successful prediction."""
    recognized_ids = (
        articles.select("event_id")
        .distinct()
        .join(get_recognized_event_ids(predictions), "event_id")
    )
    return compute_agreement(
        mentions,
        extract_span_mentions(predictions),
        ["event_id", "entity"],
        within=recognized_ids,
    )


def compare_dictionary_to_recognizer(
    articles: DataFrame, dictionary: Dictionary, predictions: DataFrame
) -> DataFrame:
    """Count, per entity type, the mentions found by both extractors and by only one of them."""
    matches = dictionary.matches(select_article_texts(articles, "event_id"))
    agreement = compute_recognizer_agreement(matches, articles, predictions)
    return agreement.withColumnsRenamed(
        {"extra": "dictionary_only", "missed": "recognizer_only"}
    )


def find_unlisted_entities(
    articles: DataFrame, gazetteer: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return recognized entities that have no gazetteer entry of the same type."""
    entity_key = ["entity", "entity_type"]
    known_entities = gazetteer.select(
        normalize_name("surface").alias("entity"), "entity_type"
    ).distinct()
    events = articles.select("event_id", "url", "fetched_at").distinct()
    per_story = (
        extract_event_mentions(predictions)
        .join(events, "event_id")
        .groupBy(*entity_key, "url")
        .agg(F.count("*").alias("events"), F.min("fetched_at").alias("first_seen"))
    )
    entity_stats = per_story.groupBy(*entity_key).agg(
        F.sum("events").alias("events"),
        F.count("*").alias("stories"),
        F.min("first_seen").alias("first_seen"),
    )
    return entity_stats.join(known_entities, entity_key, "left_anti")
