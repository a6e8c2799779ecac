"""Jobs that deduplicate re-polled articles by treating all events for a URL as one story."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namepulse.operators import stories
from namepulse.operators.extraction import select_article_texts
from namepulse.operators.windows import count_by_window
from namepulse.plans.extraction import load_dictionary
from namepulse.sources.tables import Table, load, read_batches
from namepulse.sources.workspace import Workspace
from namepulse.streaming import articles
from namepulse.streaming.replay import ReplayTable, replay

__all__ = [
    "dedup_articles",
    "deduped_window_counts",
    "story_revisions",
    "dedup_articles_stream",
    "upsert_stories_stream",
    "match_recognizer_answers_stream",
]


def _build_ordered_article_feed(spark: SparkSession, data_dir: str) -> ReplayTable:
    return ReplayTable(Table(spark, data_dir, "articles"), order_by=F.col("fetched_at"))


def dedup_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest event and the event count for each URL."""
    return stories.get_first_events_with_counts(load(spark, data_dir, "articles"))


def deduped_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sliding window counts, counting each story once at its first fetch time."""
    table = Table(spark, data_dir, "articles")
    first_events_df = stories.get_first_events(
        select_article_texts(table.read(), "url", "fetched_at", "event_id")
    )
    texts_df = table.spread(first_events_df.select("fetched_at", "content"))
    counts_df = count_by_window(load_dictionary(spark, data_dir).mentions(texts_df))
    return counts_df.withColumnRenamed("mention_count", "story_count")


def story_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each story's text versions with their validity intervals (SCD Type 2)."""
    return stories.build_text_versions(
        load(spark, data_dir, "articles"), Workspace(spark, "revisions")
    )


def dedup_articles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events by URL, emitting a URL again only after 2 minutes of inactivity."""
    workspace = Workspace(spark, "repoll-filter")
    deduplicator = articles.RepollDeduplicator(spark, workspace.path("filter"))
    feed = _build_ordered_article_feed(spark, data_dir)
    replay(deduplicator.start, workspace, feed)
    deduped_df = read_batches(spark, deduplicator.output, feed.table.schema)
    return deduped_df.select("event_id", "url", "fetched_at", "headline")


def upsert_stories_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert events over several micro-batches and return the current row for each story."""
    workspace = Workspace(spark, "story-table")
    table = articles.StoryTable(spark, workspace.path("stories"))
    replay(
        table.start,
        workspace,
        _build_ordered_article_feed(spark, data_dir),
        deliveries=3,
    )
    return table.read()


def match_recognizer_answers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join articles to the NER model outputs produced within two minutes of the fetch time."""
    workspace = Workspace(spark, "match-answers")
    path = workspace.path("matches")
    replay(
        partial(articles.start_matching_answers, path=path),
        workspace,
        _build_ordered_article_feed(spark, data_dir),
        ReplayTable(
            Table(spark, data_dir, "model_outputs"), order_by=F.col("tagged_at")
        ),
    )
    return spark.read.schema(articles.MATCHED_RESPONSES_SCHEMA).parquet(path)
