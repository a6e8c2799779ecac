"""Rankings by descending score, with ties broken by entity name in code point order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namepulse.settings import TOP_N


def get_top_rows(rows: DataFrame, score_col: str, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` rows with their ``rank``. Each task emits only its local top ``n``."""
    order_by = [F.desc(score_col), F.asc("entity")]
    top_rows = rows.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def get_top_rows_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    n: int = TOP_N,
    tie_breakers: Sequence[Column | str] = ("entity",),
) -> DataFrame:
    """Return the top ``n`` rows of each group with their ``rank``.

    Spark also applies the limit before the shuffle, so a large group never lands in one task.
    """
    window = Window.partitionBy(*group_cols).orderBy(F.desc(score_col), *tie_breakers)
    return rows.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= n
    )


def with_exact_rank(
    subset: DataFrame,
    all_rows: DataFrame,
    score_col: str,
    rank_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add to a small ``subset`` of ``all_rows`` each row's overall rank, without a global sort.

    The rank is the number of entities with a higher score, read from a score histogram, plus the
    row's position among ties. Counts that sum to N have at most sqrt(2N) distinct values, so the
    histogram is small.
    """
    join_keys = [*group_cols, score_col]
    window = Window.partitionBy(*group_cols).orderBy(F.desc(score_col))
    histogram = all_rows.groupBy(*join_keys).agg(F.count("*").alias("_names"))
    higher_score_count = F.sum("_names").over(window) - F.col("_names")
    rank_offsets = histogram.select(*join_keys, higher_score_count.alias("_above"))
    peers = all_rows.select(*join_keys, F.col("entity").alias("_peer"))
    return (
        subset.join(peers, join_keys)
        .filter(F.col("_peer") <= F.col("entity"))
        .groupBy(*subset.columns)
        .agg(F.count("*").alias("_place"))
        .join(rank_offsets, join_keys)
        .select(*subset.columns, (F.col("_above") + F.col("_place")).alias(rank_col))
    )


def sum_counts_by_entity(counts: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Sum ``mention_count`` into ``total`` per entity across windows and types, like the chart."""
    valid_counts = counts.filter(
        F.col("entity").isNotNull() & F.col("mention_count").isNotNull()
    )
    return valid_counts.groupBy(*group_cols, "entity").agg(
        F.sum("mention_count").alias("total")
    )


def get_top_entities(
    counts: DataFrame, n: int = TOP_N, where: Column | None = None
) -> DataFrame:
    """Return ``rank``, ``entity`` and ``total`` of the dashboard's top ``n`` entities."""
    return get_top_rows(
        sum_counts_by_entity(counts if where is None else counts.filter(where)),
        "total",
        n,
    )
