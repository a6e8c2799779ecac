"""Pipeline audit jobs: broker lag, count reconciliation and gazetteer validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namepulse.operators import audits
from namepulse.operators.count_messages import decode_counts
from namepulse.plans.extraction import load_dictionary
from namepulse.sources.tables import load, load_repartitioned

__all__ = [
    "publishing_lag",
    "index_reconciliation",
    "gazetteer_problems",
]


def publishing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure article latency from fetch to broker, per topic partition and hour."""
    return audits.publishing_lag(
        load_repartitioned(spark, data_dir, "article_messages")
    )


def index_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published and stored counts per day, reporting missing and mismatched records."""
    published = decode_counts(load_repartitioned(spark, data_dir, "count_messages"))
    return audits.reconcile_counts(published, load(spark, data_dir, "stored_counts"))


def gazetteer_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gazetteer entries that can never match or that count a mention more than once."""
    gazetteer = load(spark, data_dir, "gazetteer")
    return audits.gazetteer_problems(gazetteer, load_dictionary(spark, data_dir))
