"""Jobs that extract entities from ``articles`` and compare extraction methods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namepulse.models import capitalized_runs
from namepulse.operators import extraction
from namepulse.operators.aliases import Aliases, merge_aliases
from namepulse.operators.dictionary import Dictionary
from namepulse.operators.recognizer import (
    ModelExtractor,
    ModelLoader,
    extract_numbered_mentions,
    extract_event_mentions,
    extract_span_mentions,
)
from namepulse.sources.tables import load, load_repartitioned
from namepulse.sources.workspace import Workspace

__all__ = [
    "article_text",
    "dictionary_mentions",
    "dictionary_longest_spans",
    "text_bound_loss",
    "recognizer_mentions",
    "name_spellings",
    "merge_entity_aliases",
    "review_entity_aliases",
    "pluggable_model_mentions",
    "extraction_health",
    "extractor_agreement",
    "unlisted_entities",
]


def load_dictionary(spark: SparkSession, data_dir: str) -> Dictionary:
    """Build a dictionary extractor from the ``gazetteer`` table."""
    return Dictionary(
        load_repartitioned(spark, data_dir, "gazetteer"), Workspace(spark, "dictionary")
    )


def article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's truncated text, as used for entity extraction."""
    return extraction.truncate_article_texts(load(spark, data_dir, "articles"))


def dictionary_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract gazetteer organizations, people, places and products from each event."""
    articles = load_repartitioned(spark, data_dir, "articles")
    return extraction.extract_article_mentions(
        articles, load_dictionary(spark, data_dir)
    )


def dictionary_longest_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-overlapping dictionary matches, dropping those nested in a longer match."""
    articles = load_repartitioned(spark, data_dir, "articles")
    return extraction.find_longest_matches(articles, load_dictionary(spark, data_dir))


def text_bound_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities lost to truncation by also matching against the full article text."""
    articles = load_repartitioned(spark, data_dir, "articles")
    return extraction.measure_truncation_loss(
        articles, load_dictionary(spark, data_dir)
    )


def recognizer_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert external recognizer spans of tracked types to normalized, deduplicated mentions."""
    return extract_numbered_mentions(
        load_repartitioned(spark, data_dir, "model_outputs")
    )


def name_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the recognizer's raw spellings for each normalized entity name."""
    return extraction.spellings(load(spark, data_dir, "model_outputs"))


def merge_entity_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each recognized entity to its canonical name, with individual and merged event counts."""
    mentions = extract_span_mentions(
        load_repartitioned(spark, data_dir, "model_outputs")
    )
    return merge_aliases(mentions, Workspace(spark, "aliases"))


def review_entity_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List alias merges, flagging those that may have combined distinct entities."""
    mentions = extract_span_mentions(
        load_repartitioned(spark, data_dir, "model_outputs")
    )
    return Aliases.of_mentions(mentions, Workspace(spark, "aliases")).review()


def pluggable_model_mentions(
    spark: SparkSession, data_dir: str, load_model: ModelLoader = capitalized_runs
) -> DataFrame:
    """Extract entity mentions from each event using a caller-supplied model.

    Model outputs are written first, so reading the result repeatedly never reruns inference.
    Failed events and their errors are written to a separate partition.
    """
    path = Workspace(spark, "model-answers").path("answers")
    texts = extraction.select_article_texts(
        load_repartitioned(spark, data_dir, "articles"), "event_id"
    )
    outputs = ModelExtractor(load_model).answers(texts)
    outcome = F.when(F.col("failure").isNull(), "answered").otherwise("failed")
    outputs.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(path)
    return extract_event_mentions(spark.read.schema(outputs.schema).parquet(path))


def extraction_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize hourly recognizer outcomes to distinguish low feed volume from model failures."""
    articles = load(spark, data_dir, "articles")
    outputs = load(spark, data_dir, "model_outputs")
    return extraction.summarize_recognizer_health(articles, outputs)


def extractor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions per entity type found by only the dictionary, only the recognizer, or both."""
    return extraction.compare_dictionary_to_recognizer(
        load_repartitioned(spark, data_dir, "articles"),
        load_dictionary(spark, data_dir),
        load_repartitioned(spark, data_dir, "model_outputs"),
    )


def unlisted_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recognized entities missing from the gazetteer, as candidates for new entries."""
    return extraction.find_unlisted_entities(
        load(spark, data_dir, "articles"),
        load(spark, data_dir, "gazetteer"),
        load_repartitioned(spark, data_dir, "model_outputs"),
    )
