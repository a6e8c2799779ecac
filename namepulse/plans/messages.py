"""Jobs that publish, consume and validate article and count messages."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namepulse.operators import article_messages, count_messages
from namepulse.settings import ARTICLES_TOPIC, COUNTS_TOPIC, DEAD_LETTER_TOPIC
from namepulse.sources.tables import Table, load_repartitioned
from namepulse.sources.topics import FolderBroker
from namepulse.sources.workspace import Workspace
from namepulse.streaming.articles import DEAD_LETTER_HEADERS_SCHEMA, start_dead_letters
from namepulse.streaming.lag import BoundedConsumer
from namepulse.streaming.replay import ReplayTable, replay
from namepulse.streaming.runner import RunConfig

__all__ = [
    "encode_article_messages",
    "decode_article_messages",
    "dead_letter_stream",
    "consumer_lag_stream",
    "article_violations",
    "message_field_profile",
    "encode_count_messages",
    "count_message_violations",
]

_VALUE_EXPR = "cast(payload as string) as value"
_BACKLOG_DELIVERIES = 8


def encode_article_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish archived articles as JSON messages and return the topic contents."""
    broker = FolderBroker(spark, Workspace(spark, "republish-articles").path("topics"))
    articles = load_repartitioned(spark, data_dir, "articles")
    broker.publish(
        article_messages.encode_articles(articles, headers=["event_id", "fetched_at"])
    )
    published = broker.read_with_headers(
        ARTICLES_TOPIC, "event_id string, fetched_at string"
    )
    topic = F.lit(ARTICLES_TOPIC).alias("topic")
    return published.select("event_id", topic, "fetched_at", F.expr(_VALUE_EXPR))


def decode_article_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw messages into typed article events, dropping those without a valid timestamp."""
    return article_messages.decode_articles(
        load_repartitioned(spark, data_dir, "article_messages")
    )


def dead_letter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split article messages into valid messages and dead letters, and return the dead letters."""
    workspace = Workspace(spark, "dead-letters")
    broker = FolderBroker(spark, workspace.path("topics"))
    messages = ReplayTable(Table(spark, data_dir, "article_messages"), spread=True)
    replay(partial(start_dead_letters, broker=broker), workspace, messages)
    payload_bytes = F.coalesce(F.octet_length("payload"), F.lit(0)).alias(
        "payload_bytes"
    )
    dead_letters = broker.read_with_headers(
        DEAD_LETTER_TOPIC, DEAD_LETTER_HEADERS_SCHEMA
    )
    return dead_letters.select("message_id", "reason", payload_bytes)


def consumer_lag_stream(
    spark: SparkSession,
    data_dir: str,
    limit: int | None = None,
    threshold: int | None = None,
) -> DataFrame:
    """Consume all article messages with a rate limit and return lag per partition and batch.

    By default, the per-partition ``limit`` clears the backlog in eight batches, and a partition
    is flagged with a warning while it is more than two batches behind.
    """
    workspace = Workspace(spark, "backlog")
    messages = Table(spark, data_dir, "article_messages")
    if limit is None:
        max_backlog = (
            messages.read()
            .groupBy("partition_no")
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        limit = math.ceil((max_backlog or 1) / _BACKLOG_DELIVERIES)
    threshold = 2 * limit if threshold is None else threshold
    consumer = BoundedConsumer(spark, workspace.path("consumer"), limit, threshold)
    consumer.run(messages.stream(), RunConfig(workspace.path("checkpoint"), drain=True))
    return consumer.lag()


def article_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find article message fields that are missing, non-string, blank or invalid."""
    return article_messages.find_field_violations(
        load_repartitioned(spark, data_dir, "article_messages")
    )


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types that producers actually sent each day."""
    return article_messages.profile_fields(
        load_repartitioned(spark, data_dir, "article_messages")
    )


def encode_count_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish stored counts with no null fields as JSON messages and return the topic contents."""
    broker = FolderBroker(spark, Workspace(spark, "republish-counts").path("topics"))
    counts = load_repartitioned(spark, data_dir, "stored_counts").dropna()
    timestamp_cols = ["window_start", "window_end", "trigger_at"]
    broker.publish(
        count_messages.encode_counts(counts, headers=["record_id", *timestamp_cols])
    )
    headers_schema = ", ".join(
        ["record_id bigint", *(f"{name} string" for name in timestamp_cols)]
    )
    topic = F.lit(COUNTS_TOPIC).alias("topic")
    published = broker.read_with_headers(COUNTS_TOPIC, headers_schema)
    return published.select("record_id", topic, *timestamp_cols, F.expr(_VALUE_EXPR))


def count_message_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data quality violations in count messages that would distort dashboard results."""
    return count_messages.find_count_violations(
        load_repartitioned(spark, data_dir, "count_messages")
    )
