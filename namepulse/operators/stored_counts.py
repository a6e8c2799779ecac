"""Compaction, upserts and reports for the stored counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namepulse.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    period_number,
    period_start,
    shift_time,
    utc_day,
)
from namepulse.operators.ordered import RangePartitionedRows
from namepulse.operators.ranking import (
    sum_counts_by_entity,
    get_top_rows,
    get_top_rows_per_group,
    with_exact_rank,
)
from namepulse.schemas import COUNT_KEY
from namepulse.settings import COUNTS_TOPIC, ENTITY_TYPES, TOP_N
from namepulse.sources.daily import index_name, with_day
from namepulse.sources.versioned import VersionedTable
from namepulse.sources.workspace import Workspace

COUNT_COLUMNS = (*COUNT_KEY, "mention_count", "emitted_at")

# Enough for sixty years of daily top-ten lists for every entity type.
_MAX_BROADCAST_ENTITIES = 1_000_000


def latest_counts(
    counts: DataFrame,
    order_by: Sequence[str] = ("emitted_at", "record_id"),
    **aggregates: Column,
) -> DataFrame:
    """Return the latest record per window and entity by ``order_by``; nulls sort as oldest.

    The ``aggregates`` are computed over all records of the key, and add or replace columns.
    """
    record_cols = [name for name in counts.columns if name not in aggregates]
    latest = F.max(
        F.struct(
            *order_by,
            *(name for name in record_cols if name not in (*COUNT_KEY, *order_by)),
        )
    )
    agg_exprs = [value.alias(name) for name, value in aggregates.items()]
    grouped = counts.groupBy(*COUNT_KEY).agg(latest.alias("_last"), *agg_exprs)
    return grouped.select("*", "_last.*").select(*record_cols, *aggregates)


def compact(counts: DataFrame, table: VersionedTable) -> None:
    """Rewrite ``table`` with the latest record per key and the key's record count in ``copies``.

    ``counts`` may be read from ``table`` itself: old rows remain until the new ones are committed.
    """
    if "records" in counts.columns:
        raise ValueError("days that have expired no longer have records to compact")
    copies = F.col("copies") if "copies" in counts.columns else F.lit(1)
    records = with_day(
        counts.select("record_id", *COUNT_COLUMNS, copies.alias("copies"))
    )
    table.replace(latest_counts(records, copies=F.sum("copies")))


def upsert(
    counts: DataFrame, origin: str, table: VersionedTable, workspace: Workspace
) -> None:
    """Upsert records with no null fields into ``table``, keeping the latest emission per key.

    ``origin`` is ``stored`` or ``message``. Timestamp ties are broken in favor of ``message``, then
    the larger ``record_id``. The operation is idempotent.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        flagged = df.withColumn("_is_message", F.col("origin") == "message")
        return latest_counts(flagged, ["emitted_at", "_is_message", "record_id"]).drop(
            "_is_message"
        )

    valid_counts = counts.select("record_id", *COUNT_COLUMNS).dropna()
    updates = with_day(valid_counts.withColumn("origin", F.lit(origin)))
    if table.exists():
        updates = workspace.save(deduplicate(updates))
    table.merge(updates, deduplicate, moving_key=COUNT_KEY)
    workspace.discard(updates)


def summarize_days(counts: DataFrame) -> DataFrame:
    """Summarize each day. ``carried_over`` counts records whose window ended on an earlier day."""
    start = F.col("window_start")
    end = F.col("window_end")
    summary = counts.groupBy("day").agg(
        F.count("*").alias("records"),
        F.count_distinct("entity").alias("entities"),
        F.count_distinct(start, end).alias("windows"),
        F.coalesce(F.sum("mention_count"), F.lit(0)).alias("total"),
        F.count_if(utc_day(end) < F.col("day")).alias("carried_over"),
    )
    name = F.coalesce(index_name(), F.lit(f"{COUNTS_TOPIC}-undated"))
    return summary.select(name.alias("index_name"), *summary.columns[1:])


def compute_corrected_totals(counts: DataFrame) -> DataFrame:
    """Compute entity totals: as charted, deduplicated, and deduplicated without window overlap."""
    start = F.unix_micros("window_start")
    duration = F.unix_micros("window_end") - start
    valid_counts = counts.select("record_id", *COUNT_COLUMNS).dropna(
        subset=[*COUNT_KEY, "mention_count"]
    )
    latest = latest_counts(
        valid_counts.filter(duration > 0), charted=F.sum("mention_count")
    )
    tumbling_count = F.when(start % duration == 0, F.col("mention_count")).otherwise(0)
    return latest.groupBy("entity").agg(
        F.sum("charted").alias("chart_total"),
        F.sum("mention_count").alias("latest_total"),
        F.sum(tumbling_count).alias("corrected_total"),
    )


def compute_hourly_top_entity_totals(
    counts: DataFrame, workspace: Workspace, n: int = TOP_N
) -> DataFrame:
    """Compute zero-filled totals and running totals per emission hour of the top ``n`` entities."""
    valid_counts = counts.filter(F.col("emitted_at").isNotNull())
    hourly, bounds = workspace.save_measured(
        sum_counts_by_entity(
            valid_counts, period_number("emitted_at", HOUR).alias("hour")
        ),
        first=F.min("hour"),
        last=F.max("hour"),
    )
    totals = hourly.groupBy("entity").agg(F.sum("total").alias("total"))
    top_entities = get_top_rows(totals, "total", n).select("entity")
    hours = F.sequence(
        *(F.lit(bounds.get(bound)).cast("bigint") for bound in ("first", "last"))
    )
    zeros = top_entities.select(
        "entity", F.explode(hours).alias("hour"), F.lit(0).alias("total")
    )
    filled = (
        hourly.join(F.broadcast(top_entities), "entity")
        .unionByName(zeros)
        .groupBy("entity", "hour")
        .agg(F.sum("total").alias("total"))
    )
    return filled.select(
        "entity",
        period_start(F.col("hour"), HOUR).alias("hour_start"),
        "total",
        F.sum("total")
        .over(Window.partitionBy("entity").orderBy("hour"))
        .alias("running_total"),
    )


def daily_leaders(counts: DataFrame, workspace: Workspace, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` entities per day and type, with their rank on the previous day."""
    group_cols = ["day", "entity_type"]
    join_keys = [*group_cols, "entity"]
    valid_counts = counts.dropna(subset=["emitted_at"]).filter(
        F.col("entity_type").isin(*ENTITY_TYPES)
    )
    totals = workspace.save(sum_counts_by_entity(with_day(valid_counts), *group_cols))
    top_rows = get_top_rows_per_group(totals, group_cols, "total", n)
    top_entities, metrics = workspace.save_measured(top_rows, rows=F.count("*"))
    prev_totals = totals.withColumn("day", F.date_add("day", 1))
    matched = prev_totals.join(top_entities, join_keys, "left_semi")
    # Most entities share a few small totals, so a shuffle by total would be badly skewed.
    if metrics.get("rows", 0) <= _MAX_BROADCAST_ENTITIES:
        matched = F.broadcast(matched)
    prev_ranks = with_exact_rank(
        matched, prev_totals, "total", "previous_rank", group_cols
    ).drop("total")
    return top_entities.join(prev_ranks, join_keys, "left").select(
        *group_cols, "rank", "entity", "total", F.col("previous_rank").cast("int")
    )


def find_window_gaps(counts: DataFrame, workspace: Workspace) -> DataFrame:
    """Find ranges of minutes with no window start, between the first and last stored window."""
    starts = counts.filter(F.col("window_start").isNotNull())
    minutes = starts.select(
        floor_time("window_start", MINUTE).alias("minute")
    ).distinct()
    minutes = (
        RangePartitionedRows.of(minutes, workspace, ["minute"])
        .with_previous("previous", "minute")
        .rows
    )
    num_missing = (
        period_number("minute", MINUTE) - period_number("previous", MINUTE) - 1
    )
    return minutes.filter(num_missing > 0).select(
        shift_time("previous", MINUTE).alias("first_missing"),
        shift_time("minute", -MINUTE).alias("last_missing"),
        num_missing.alias("missing_windows"),
    )
