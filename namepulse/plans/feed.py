"""Jobs that process ``feed_polls``, the raw responses from the news services."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namepulse.models import capitalized_runs
from namepulse.operators import feed
from namepulse.operators.article_messages import parse_articles
from namepulse.operators.extraction import Extractor
from namepulse.operators.recognizer import ModelExtractor
from namepulse.pipeline import Pipeline, RunningPipeline
from namepulse.plans.extraction import load_dictionary
from namepulse.settings import ARTICLES_TOPIC
from namepulse.sources.landing import Landing, read_poll_responses
from namepulse.sources.tables import Table
from namepulse.sources.topics import FolderBroker
from namepulse.sources.workspace import Workspace
from namepulse.streaming.ingest import ORIGIN_HEADERS_SCHEMA, start_ingest
from namepulse.streaming.replay import ReplayTable, replay

__all__ = [
    "feed_items",
    "poll_stats",
    "feed_rejects",
    "poll_overlap",
    "feed_outages",
    "ingest_feed_stream",
    "feed_to_top_entities",
    "feed_to_running_top_entities",
]


def _load_responses(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    """Parse responses from the ``feed_polls`` table, or directory for the ``files`` layout."""
    if layout != "parquet":
        return feed.parse_responses(
            read_poll_responses(spark, f"{data_dir}/feed_polls", layout)
        )
    polls = Table(spark, data_dir, "feed_polls")
    return feed.parse_responses(
        polls.spread(read_poll_responses(spark, polls.location.path))
    )


def feed_items(
    spark: SparkSession, data_dir: str, layout: str = "parquet"
) -> DataFrame:
    """Return one row per item in each valid response, with its four raw fields."""
    items = feed.explode_items(_load_responses(spark, data_dir, layout))
    return items.select("poll_id", "item_no", "item.*")


def poll_stats(
    spark: SparkSession, data_dir: str, layout: str = "parquet"
) -> DataFrame:
    """Return each poll's outcome and its fetched and published article counts."""
    return feed.with_item_counts(_load_responses(spark, data_dir, layout)).select(
        "poll_id", "source", "polled_at", "outcome", "fetched", "published"
    )


def feed_rejects(
    spark: SparkSession, data_dir: str, layout: str = "parquet"
) -> DataFrame:
    """Write accepted and quarantined items to separate partitions and return the rejects."""
    validated = feed.validate_responses(_load_responses(spark, data_dir, layout))
    verdict = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantine")
    validated = validated.withColumn("verdict", verdict)
    path = Workspace(spark, "feed-rejects").path("items")
    validated.write.partitionBy("verdict").parquet(path)
    stored_items = spark.read.schema(validated.schema).parquet(path)
    return stored_items.filter(F.col("verdict") == "quarantine").select(
        "poll_id", "item_no", "reason"
    )


def poll_overlap(
    spark: SparkSession, data_dir: str, layout: str = "parquet"
) -> DataFrame:
    """Measure each poll's overlap with earlier polls, which inflates mention counts."""
    responses = _load_responses(spark, data_dir, layout)
    return feed.compute_poll_overlap(responses, Workspace(spark, "poll-overlap"))


def feed_outages(
    spark: SparkSession, data_dir: str, layout: str = "parquet"
) -> DataFrame:
    """Find gaps of over a minute between valid responses and count the failed polls in each."""
    return feed.find_outages(
        _load_responses(spark, data_dir, layout), Workspace(spark, "feed-outages")
    )


def ingest_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest stage on all polls and return the published article messages."""
    workspace = Workspace(spark, "ingest")
    broker = FolderBroker(spark, workspace.path("topics"))
    polls = ReplayTable(Table(spark, data_dir, "feed_polls"), spread=True)
    replay(partial(start_ingest, broker=broker), workspace, polls)
    published = parse_articles(
        broker.read_with_headers(ARTICLES_TOPIC, ORIGIN_HEADERS_SCHEMA)
    )
    return published.select("poll_id", "item_no", "article.*")


def _build_backlog(spark: SparkSession, data_dir: str) -> Landing:
    """Expose ``feed_polls`` as a landing zone to be read in at least two micro-batches."""
    polls = Table(spark, data_dir, "feed_polls")
    half_size = max(polls.size / 2, 1)
    return Landing(
        spark,
        polls.pattern,
        max_bytes=min(half_size, ReplayTable(polls).delivery_bytes),
    )


def feed_to_top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four stages on the raw responses and return the ten most mentioned entities."""
    pipeline = Pipeline(spark, Workspace(spark, "all-stages").path("home"), drain=True)
    pipeline.run(_build_backlog(spark, data_dir), load_dictionary(spark, data_dir))
    return pipeline.rank()


def feed_to_running_top_entities(
    spark: SparkSession,
    data_dir: str,
    extractor: Extractor | None = None,
    echo: bool = False,
) -> DataFrame:
    """Run all stages without windowing, so each entity's new count replaces its previous one.

    ``extractor`` can be a dictionary, a trained tagger or a model. Defaults to the rule-based model.
    """
    base_dir = Workspace(spark, "running-stages").path("home")
    pipeline = RunningPipeline(spark, base_dir, drain=True, echo=echo)
    pipeline.run(
        _build_backlog(spark, data_dir), extractor or ModelExtractor(capitalized_runs)
    )
    return pipeline.rank()
