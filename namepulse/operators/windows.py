"""Event-time window aggregations of mentions, for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namepulse.functions.times import (
    HOUR,
    MINUTE,
    to_interval_string,
    to_micros,
    period_number,
    period_start,
    shift_time,
)
from namepulse.operators.ordered import RangePartitionedRows
from namepulse.operators.ranking import get_top_rows_per_group
from namepulse.operators.skew import salted_join
from namepulse.settings import TOP_N, Windowing
from namepulse.sources.workspace import Workspace

CANDIDATE_DELAYS = tuple(
    timedelta(seconds=delay) for delay in (0, 30, 60, 120, 300, 900, 3600)
)

_WINDOW_SALTS = 64


def count_by_window(
    mentions: DataFrame,
    windowing: Windowing = Windowing(),
    by: Sequence[str] = ("entity", "entity_type"),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``mention_count`` per ``fetched_at`` window and ``by``. Window ends are exclusive.

    Spark's partial aggregation before the shuffle mitigates skew from very frequent entities.
    """
    window = F.window(
        "fetched_at",
        to_interval_string(windowing.length),
        to_interval_string(windowing.slide),
    )
    counts = mentions.groupBy(window, *by).agg(
        F.count("*").alias("mention_count"), *extra
    )
    return counts.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *counts.columns[1:],
    )


def count_stream_by_window(
    mentions: DataFrame,
    windowing: Windowing,
    once_per: str | None = None,
    by: Sequence[str] = ("entity", "entity_type"),
    after: datetime | None = None,
) -> DataFrame:
    """Apply ``count_by_window`` to a stream, emitting a window once the watermark passes its end.

    Only mentions advance the watermark. With ``once_per``, an entity counts once per value of that
    column. Deduplication uses an aggregation, which unlike ``dropDuplicates`` does most of the
    work before the shuffle. The same watermark evicts its state, so a row older than the
    watermark is then late even for a window that is still open. With ``after``, only windows
    that start after that time are returned.

    ``once_per`` must identify one article, as ``event_id`` does. An article's distinct entities are
    collected into one row per ``fetched_at``, so its long ID is shuffled and stored only once.
    """
    if mentions.isStreaming:
        mentions = mentions.withWatermark(
            "fetched_at", to_interval_string(windowing.delay)
        )
    if once_per:
        entities = F.collect_set(F.struct("entity", "entity_type")).alias("names")
        events = mentions.groupBy("fetched_at", once_per).agg(entities)
        mentions = events.select("fetched_at", once_per, F.inline("names"))
    counts = count_by_window(mentions, windowing, by)
    return (
        counts if after is None else counts.filter(F.col("window_start") > F.lit(after))
    )


def get_closed_windows(
    event_time: Column,
    watermark_us: int,
    windowing: Windowing,
    after: datetime | None = None,
) -> Column:
    """Return the windows containing ``event_time`` that end by the watermark, or null if none do.

    ``watermark_us`` is in epoch microseconds. With ``after``, only windows that start after that
    time are returned.
    """
    length_us = to_micros(windowing.length)
    slide = windowing.slide
    first = period_number(shift_time(event_time, -windowing.length), slide) + 1
    if after is not None:
        first = F.greatest(first, period_number(F.lit(after), slide) + 1)
    last = F.least(
        period_number(event_time, slide),
        F.lit((watermark_us - length_us) // to_micros(slide)),
    )

    def build_window(index: Column) -> Column:
        start = period_start(index, slide)
        end = shift_time(start, windowing.length)
        return F.struct(start.alias("window_start"), end.alias("window_end"))

    return F.when(
        event_time.isNotNull() & (first <= last),
        F.transform(F.sequence(first, last), build_window),
    )


def measure_late_data_loss(
    mentions: DataFrame, windowing: Windowing = Windowing()
) -> DataFrame:
    """Count ``late_rows`` that miss a window, and their total ``missed_windows``, per ``delivery``.

    The late-event watermark for micro-batch N is the max event time through batch N-2, minus the
    delay. Spark's own late-row metric counts pre-aggregated rows, so it depends on partitioning.
    """
    event_us = F.unix_micros("fetched_at")
    slide_us = to_micros(windowing.slide)
    earlier_batches = Window.orderBy("delivery").rowsBetween(
        Window.unboundedPreceding, -2
    )
    max_event_times = mentions.groupBy("delivery").agg(F.max(event_us).alias("newest"))
    watermark = F.max("newest").over(earlier_batches) - to_micros(windowing.delay)
    # Small enough to broadcast: one row per delivery, each of which is a micro-batch.
    watermarks = F.broadcast(
        max_event_times.select("delivery", watermark.alias("limit"))
    )
    last_start = F.least(event_us, F.col("limit") - to_micros(windowing.length))
    num_closed = F.floor(last_start / slide_us) - F.floor(
        (event_us - to_micros(windowing.length)) / slide_us
    )
    num_missed = F.when(
        F.col("limit").isNotNull(), F.greatest(num_closed, F.lit(0))
    ).otherwise(0)
    return (
        mentions.join(watermarks, "delivery")
        .groupBy("delivery")
        .agg(
            F.count_if(num_missed > 0).alias("late_rows"),
            F.sum(num_missed).alias("missed_windows"),
        )
    )


def compute_window_shares(
    mentions: DataFrame, length: timedelta = Windowing.length
) -> DataFrame:
    """Count mentions in tumbling windows, with each entity's ``share`` of the window total."""
    tumbling = Windowing(length, length)
    totals = count_by_window(mentions, tumbling, by=()).withColumnRenamed(
        "mention_count", "_all"
    )
    counts = salted_join(
        count_by_window(mentions, tumbling),
        totals,
        ["window_start", "window_end"],
        ["entity"],
        F.lit(_WINDOW_SALTS),
    )
    return counts.withColumn("share", F.col("mention_count") / F.col("_all")).drop(
        "_all"
    )


def get_trailing_top_entities(
    mentions: DataFrame,
    length: timedelta = HOUR,
    step: timedelta = MINUTE,
    n: int = TOP_N,
) -> DataFrame:
    """Return the top ``n`` entities over a trailing window of ``length``, at every ``step``.

    This avoids exploding each entity into all 60 windows of an hour. An entity's total changes only
    when one of its steps enters or leaves the window, so it is constant over intervals of steps.
    Entities with the same interval fall in the same windows, so only their top ``n`` are
    candidates. The number of rows left to explode does not depend on entity cardinality.
    """
    steps, remainder = divmod(length, step)
    if remainder:
        raise ValueError("the length must be a whole number of steps")
    counts = mentions.groupBy(
        "entity", period_number("fetched_at", step).alias("step")
    ).count()
    entry_delta = F.struct(
        (F.col("step") + 1).alias("since"), F.col("count").alias("change")
    )
    exit_delta = F.struct(
        (F.col("step") + 1 + steps).alias("since"), (-F.col("count")).alias("change")
    )
    entity_window = Window.partitionBy("entity").orderBy("since")
    intervals = (
        counts.select("entity", F.inline(F.array(entry_delta, exit_delta)))
        .select(
            "entity",
            "since",
            F.lead("since").over(entity_window).alias("until"),
            F.sum("change").over(entity_window).alias("total"),
        )
        .filter((F.col("total") > 0) & (F.col("until") > F.col("since")))
    )
    candidates = get_top_rows_per_group(
        intervals, ["since", "until"], "total", n
    ).select(
        F.explode(F.sequence("since", F.col("until") - 1)).alias("end"),
        "entity",
        "total",
    )
    return get_top_rows_per_group(candidates, ["end"], "total", n).select(
        period_start(F.col("end"), step).alias("window_end"), "rank", "entity", "total"
    )


def measure_loss_by_delay(
    mentions: DataFrame,
    workspace: Workspace,
    delays: Sequence[timedelta] = CANDIDATE_DELAYS,
    slide: timedelta = Windowing.slide,
) -> DataFrame:
    """Count rows that would miss one or both of their windows under each watermark delay.

    Windows are two slides long. A row misses a window that ends at or before its high-water mark
    minus the delay. The high-water mark is the max ``fetched_at`` of the rows that arrived earlier.
    """
    arrivals = mentions.groupBy(
        "arrived_at", period_number("fetched_at", slide).alias("slide_no")
    ).agg(F.count("*").alias("rows"), F.max("fetched_at").alias("newest"))
    # Ties on arrival time sort oldest first, and older rows cannot close a later window.
    sorted_arrivals = RangePartitionedRows.of(
        arrivals, workspace, ["arrived_at", "slide_no"]
    )
    with_high_water_mark = sorted_arrivals.with_earlier_max(
        "high_mark", F.col("newest")
    ).rows
    lateness = F.unix_micros("high_mark") - (F.col("slide_no") + 1) * to_micros(slide)
    delay_us = F.col("delay")
    num_missed = (
        F.when(lateness >= delay_us + to_micros(slide), 2)
        .when(lateness >= delay_us, 1)
        .otherwise(0)
    )
    missed_one, missed_both = (
        F.sum(F.when(num_missed == count, F.col("rows")).otherwise(0))
        for count in (1, 2)
    )
    candidate_delays = F.array(
        *(F.lit(to_micros(delay)).cast("bigint") for delay in delays)
    )
    total_missed = F.col("missed_one") + 2 * F.col("missed_both")
    return (
        with_high_water_mark.withColumn("delay", F.explode(candidate_delays))
        .groupBy("delay")
        .agg(
            missed_one.alias("missed_one"),
            missed_both.alias("missed_both"),
            F.sum("rows").alias("rows"),
        )
        .select(
            (delay_us / 1_000_000).cast("int").alias("delay_seconds"),
            "missed_one",
            "missed_both",
            (total_missed / (2 * F.col("rows"))).alias("lost_share"),
        )
    )
