"""Parsing of news API responses into articles, and polling health reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namepulse.functions.ids import stable_uuid
from namepulse.functions.payloads import (
    parse_json_skeleton,
    string_struct_type,
    with_column_evaluated_once,
    with_parsed_json,
)
from namepulse.functions.text import has_text, strip
from namepulse.functions.times import to_micros
from namepulse.operators.ordered import RangePartitionedRows
from namepulse.schemas import FEED_ITEM_FIELDS
from namepulse.settings import DEFAULT_CATEGORY, POLL_INTERVAL
from namepulse.sources.workspace import Workspace

_FEED_ITEM_SCHEMA = string_struct_type(FEED_ITEM_FIELDS)


def parse_responses(polls: DataFrame) -> DataFrame:
    """Add each poll's ``outcome`` and, if that is ``ok``, its parsed ``items``.

    Array elements that are not JSON objects become null items. Most responses parse directly;
    one that also contains strings or numbers is parsed element by element, so that these do not
    invalidate the other items.
    """
    status = F.col("http_status")
    payload = F.when(status < 400, F.col("payload"))
    polls = with_parsed_json(polls, "_direct", payload, f"array<{_FEED_ITEM_SCHEMA}>")
    polls = with_parsed_json(
        polls, "_mixed", F.when(F.col("_direct").isNull(), payload), "array<string>"
    )
    fallback_items = F.zip_with(
        "_mixed",
        parse_json_skeleton(payload, "array<string>"),
        lambda text, skeleton: F.from_json(
            F.when(skeleton.startswith("{"), text), _FEED_ITEM_SCHEMA
        ),
    )
    polls = with_column_evaluated_once(
        polls, "items", F.coalesce("_direct", fallback_items)
    )
    outcome = (
        F.when(status.isNull(), "no_response")
        .when(status >= 400, "http_error")
        .when(F.col("items").isNull(), "not_a_list")
        .otherwise("ok")
    )
    return polls.drop("_direct", "_mixed").withColumn("outcome", outcome)


def get_rejection_reason(item: Column) -> Column:
    """Return the reason an item fails validation, or null if it is valid."""
    return (
        F.when(item.isNull(), "not_an_object")
        .when(~has_text(item["headline"]), "no_headline")
        .when(~has_text(item["url"]), "no_url")
    )


def explode_items(responses: DataFrame) -> DataFrame:
    """Explode successful responses into a zero-based ``item_no`` and the unmodified ``item``."""
    return responses.select(
        "poll_id", "source", "polled_at", F.posexplode("items").alias("item_no", "item")
    )


def to_articles(responses: DataFrame) -> DataFrame:
    """Convert valid items to article events, keeping ``poll_id`` and ``item_no``.

    An item that reappears in a later poll becomes a new event with a new ID.
    """
    item = F.col("item")
    category = F.when(has_text(item["category"]), strip(item["category"]))
    event_id = stable_uuid("source", F.unix_micros("polled_at"), "poll_id", "item_no")
    return (
        explode_items(responses)
        .filter(get_rejection_reason(item).isNull())
        .select(
            "poll_id",
            "item_no",
            event_id.alias("event_id"),
            "source",
            F.col("polled_at").alias("fetched_at"),
            strip(item["headline"]).alias("headline"),
            F.nullif(item["summary"], F.lit("")).alias("body"),
            strip(item["url"]).alias("url"),
            F.coalesce(category, F.lit(DEFAULT_CATEGORY)).alias("category"),
        )
    )


def with_item_counts(responses: DataFrame) -> DataFrame:
    """Add ``fetched``, the total item count, and ``published``, the valid item count."""
    valid_items = F.filter("items", lambda item: get_rejection_reason(item).isNull())
    return responses.withColumns(
        {
            "fetched": F.coalesce(F.array_size("items"), F.lit(0)),
            "published": F.coalesce(F.array_size(valid_items), F.lit(0)),
        }
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Return one row per item, plus one row with ``item_no`` -1 per failed response.

    Accepted rows have a null ``reason`` and the ``item``; rejected rows have a ``reason`` and
    their ``raw`` content.
    """
    is_ok = F.col("outcome") == "ok"
    any_rejected = F.exists(
        "items", lambda item: get_rejection_reason(item).isNotNull()
    )
    raw_elements = F.when(any_rejected, F.from_json("payload", "array<string>"))
    exploded = with_column_evaluated_once(responses, "_elements", raw_elements).select(
        "*", F.posexplode_outer("items").alias("item_no", "item")
    )
    reason = F.when(is_ok, get_rejection_reason(F.col("item"))).otherwise(
        F.col("outcome")
    )
    raw = F.when(is_ok, F.get("_elements", "item_no")).otherwise(F.col("payload"))
    return exploded.filter(~is_ok | F.col("item_no").isNotNull()).select(
        "poll_id",
        "source",
        "polled_at",
        F.coalesce("item_no", F.lit(-1)).alias("item_no"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.col("item")).alias("item"),
        F.when(reason.isNotNull(), raw).alias("raw"),
    )


def compute_poll_overlap(responses: DataFrame, workspace: Workspace) -> DataFrame:
    """Count each successful poll's distinct URLs, repeats from the previous poll and new URLs."""
    urls = F.filter(
        F.transform("items", lambda item: strip(item["url"])), lambda url: url != ""
    )
    polls = workspace.save(
        responses.filter(F.col("outcome") == "ok").select(
            "poll_id", "source", "polled_at", F.array_distinct(urls).alias("urls")
        )
    )
    new_url_counts = (
        polls.withColumn("url", F.explode("urls"))
        .groupBy("source", "url")
        .agg(F.min(F.struct("polled_at", "poll_id"))["poll_id"].alias("poll_id"))
        .groupBy("poll_id")
        .agg(F.count("*").cast("int").alias("new_urls"))
    )
    partitioned = RangePartitionedRows.of(
        polls, workspace, ["polled_at", "poll_id"], keys=["source"]
    )
    with_previous = partitioned.with_previous("previous_urls", "urls").rows
    repeated_count = F.array_size(F.array_intersect("urls", "previous_urls"))
    return with_previous.join(new_url_counts, "poll_id", "left").select(
        "poll_id",
        "source",
        F.array_size("urls").alias("urls"),
        F.coalesce(repeated_count, F.lit(0)).alias("repeated_urls"),
        F.coalesce("new_urls", F.lit(0)).alias("new_urls"),
    )


def find_outages(
    responses: DataFrame,
    workspace: Workspace,
    gap_threshold: timedelta = 6 * POLL_INTERVAL,
) -> DataFrame:
    """Find each source's long gaps between successful polls and count the failures in each."""
    is_ok = F.col("outcome") == "ok"
    polls_by_time = responses.groupBy("source", "polled_at").agg(
        F.bool_or(is_ok).alias("good"), F.count("*").alias("polls")
    )
    partitioned = RangePartitionedRows.of(
        polls_by_time, workspace, ["polled_at"], keys=["source"]
    )
    success_time = F.when(F.col("good"), F.col("polled_at"))
    return (
        partitioned.with_earlier_max("last_good", success_time)
        .rows.groupBy("source", "last_good")
        .agg(
            F.min(success_time).alias("next_good"),
            F.sum(F.when(F.col("good"), 0).otherwise(F.col("polls"))).alias(
                "failed_polls"
            ),
        )
        .filter(
            F.unix_micros("next_good") - F.unix_micros("last_good")
            > to_micros(gap_threshold)
        )
    )
