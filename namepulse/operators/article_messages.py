"""Encode, decode and validate the seven-field JSON message for an article event."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namepulse.functions.ids import UUID4_PATTERN
from namepulse.functions.payloads import (
    get_json_type,
    to_json_line,
    parse_json_skeleton,
    string_struct_type,
    decode_utf8,
    is_json_string,
    with_column_evaluated_once,
    with_parsed_json,
)
from namepulse.functions.text import has_text
from namepulse.functions.times import fetch_time_text, parse_fetch_time, utc_day
from namepulse.schemas import ARTICLE_FIELDS
from namepulse.settings import (
    ARTICLES_TOPIC,
    CLEAN_ARTICLES_TOPIC,
    DEAD_LETTER_TOPIC,
    NEWS_SOURCES,
)


def encode_articles(
    articles: DataFrame, headers: Sequence[str] = (), topic: str = ARTICLES_TOPIC
) -> DataFrame:
    """Serialize articles to ``topic`` and ``value``, passing the ``headers`` columns through."""
    formatted = articles.withColumn("fetched_at", fetch_time_text("fetched_at"))
    return formatted.select(
        F.lit(topic).alias("topic"),
        to_json_line(*ARTICLE_FIELDS).alias("value"),
        *headers,
    )


def parse_articles(
    messages: DataFrame, fields: Sequence[str] = ARTICLE_FIELDS
) -> DataFrame:
    """Add an ``article`` struct of the raw ``fields``, null if ``payload`` is not a JSON object."""
    return with_parsed_json(
        messages, "article", decode_utf8("payload"), string_struct_type(fields)
    )


def decode_articles(
    messages: DataFrame,
    fields: Sequence[str] = ARTICLE_FIELDS,
    kept: Sequence[str] = ("message_id",),
) -> DataFrame:
    """Return the ``kept`` columns and ``fields`` of every message with a valid ``fetched_at``.

    The other fields may be missing: an article without a headline can still be counted.
    """
    parsed = parse_articles(messages, fields).select(*kept, "article.*")
    timestamped = with_column_evaluated_once(
        parsed, "fetched_at", parse_fetch_time(F.col("fetched_at"))
    )
    return timestamped.filter(F.col("fetched_at").isNotNull())


def route_dead_letters(
    messages: DataFrame,
    clean_topic: str = CLEAN_ARTICLES_TOPIC,
    dead_topic: str = DEAD_LETTER_TOPIC,
) -> DataFrame:
    """Route every message, unchanged, to either the clean topic or the dead-letter topic.

    Dead letters are the messages that ``decode_articles`` would drop; ``reason`` says why.
    """
    raw_fetched_at = F.col("article.fetched_at")
    reason = (
        F.when(F.coalesce(F.octet_length("payload"), F.lit(0)) == 0, "empty")
        .when(F.col("article").isNull(), "malformed_json")
        .when(raw_fetched_at.isNull(), "missing_time")
        .when(parse_fetch_time(raw_fetched_at).isNull(), "bad_time")
    )
    classified = parse_articles(messages, ["fetched_at"]).withColumn("reason", reason)
    topic = F.when(F.col("reason").isNull(), clean_topic).otherwise(dead_topic)
    return classified.select(
        topic.alias("topic"), F.col("payload").alias("value"), "message_id", "reason"
    )


def find_field_violations(
    messages: DataFrame, sources: Sequence[str] = NEWS_SOURCES
) -> DataFrame:
    """Return ``message_id``, ``field`` and ``problem`` for each invalid field of a JSON object."""
    parsed = parse_articles(messages).filter(F.col("article").isNotNull())
    article = F.col("article")
    validation_rules = {
        "event_id": article["event_id"].rlike(UUID4_PATTERN),
        "source": article["source"].isin(*sources),
        "fetched_at": parse_fetch_time(article["fetched_at"]).isNotNull(),
    }

    def check_field(field: str) -> Column:
        value = article[field]
        is_non_string = value.isNotNull() & ~is_json_string(
            value, decode_utf8("payload"), field
        )
        if field == "body":
            return F.when(is_non_string, "not_text")
        return (
            F.when(value.isNull(), "missing")
            .when(is_non_string, "not_text")
            .when(~has_text(value), "blank")
            .when(~validation_rules.get(field, F.lit(True)), "bad_value")
        )

    field_checks = [
        F.struct(F.lit(field).alias("field"), check_field(field).alias("problem"))
        for field in ARTICLE_FIELDS
    ]
    checked = parsed.select("message_id", F.inline(F.array(*field_checks)))
    return checked.filter(F.col("problem").isNotNull())


def profile_fields(messages: DataFrame) -> DataFrame:
    """Count messages by arrival day, top-level key and JSON type."""
    parsed = parse_articles(messages, ["fetched_at"]).filter(
        F.col("article").isNotNull()
    )
    parsed = with_column_evaluated_once(
        parsed,
        "members",
        parse_json_skeleton(decode_utf8("payload"), "map<string,string>"),
    )
    members = parsed.withColumn(
        "keys_from_end", F.reverse(F.map_keys("members"))
    ).select(
        "arrived_at",
        "keys_from_end",
        F.posexplode("members").alias("position", "field", "value"),
    )
    # For duplicate keys, keep only the last value.
    last_position = F.size("keys_from_end") - F.array_position(
        "keys_from_end", F.col("field")
    )
    field = F.col("field")
    json_type = F.col("json_type")
    is_expected = field.isin(*ARTICLE_FIELDS) & (json_type == "string")
    return (
        members.filter(F.col("position") == last_position)
        .groupBy(
            utc_day("arrived_at").alias("day"),
            field,
            get_json_type(F.col("value")).alias("json_type"),
        )
        .agg(F.count("*").alias("messages"))
        .withColumn(
            "in_contract", is_expected | ((field == "body") & (json_type == "null"))
        )
    )
