"""Capture late-arriving mentions in a side output and backfill their window counts."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from namepulse.operators.windows import get_closed_windows, count_stream_by_window
from namepulse.schemas import COUNT_KEY, WINDOW_COUNTS_SCHEMA
from namepulse.settings import Windowing
from namepulse.sources.location import StoragePath
from namepulse.sources.tables import append_batch, read_batches
from namepulse.sources.versioned import MergeOnReadTable
from namepulse.streaming.runner import (
    RunConfig,
    parse_batch_number,
    start_foreach_batch,
)

log = logging.getLogger(__name__)

LATE_MENTIONS_SCHEMA = (
    "job_started timestamp, delivery bigint, fetched_at timestamp, entity string, "
    "entity_type string, missed array<struct<window_start: timestamp, window_end: timestamp>>"
)


def _sum_counts(counts: DataFrame) -> DataFrame:
    key_cols = counts.drop("mention_count").columns
    return counts.groupBy(*key_cols).agg(F.sum("mention_count").alias("mention_count"))


class LateMentions:
    """The late-data side output of a counting job, and the counts recovered from it.

    Spark drops late rows during aggregation and reports only an approximate count. To capture
    them, mentions also bypass the aggregation in the same micro-batch and are compared with the
    same watermark it used. Every (mention, window) pair is therefore either counted or stored
    here, regardless of batch boundaries and restarts.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._rows = spark, f"{path}/rows"
        self._recovered = MergeOnReadTable(spark, f"{path}/recovered", _sum_counts)
        self._take_overs = StoragePath(spark, path) / "take-overs"

    def start_counting(
        self,
        mentions: DataFrame,
        emit: Callable[[DataFrame, str], object],
        run: RunConfig,
        windowing: Windowing,
        settings: Mapping[str, object],
        after: datetime | None = None,
    ) -> StreamingQuery:
        """Call ``emit(counts, batch)`` as windows close, and store rows that missed any window.

        Late rows are stored with all their columns. If ``after`` is set, only windows that start
        after it are counted or recorded as missed.
        """
        counts = count_stream_by_window(mentions, windowing, after=after)
        combined_df = counts.unionByName(
            mentions.select(F.struct("*").alias("mention")), allowMissingColumns=True
        )
        is_count = F.col("mention_count").isNotNull()
        num_missed = F.array_size("missed")
        job_started = F.lit(run.first_started(self._spark))

        def route_batch(batch_df: DataFrame, batch: str) -> None:
            batch_no = parse_batch_number(batch)
            watermark = run.late_limit(self._spark, batch_no)
            windows = get_closed_windows(
                F.col("mention.fetched_at"), watermark, windowing, after
            )
            output_df = (
                batch_df.withColumn("missed", windows)
                .filter(is_count | (num_missed > 0))
                .persist()
            )
            try:
                num_counts, num_late, total_missed = output_df.agg(
                    F.count_if(is_count), F.count_if(~is_count), F.sum(num_missed)
                ).first()
                if num_counts:
                    emit(output_df.filter(is_count).select(*counts.columns), batch)
                if num_late:
                    late_df = output_df.filter(~is_count).select("mention.*", "missed")
                    audit_cols = {
                        "job_started": job_started,
                        "delivery": F.lit(batch_no).cast("bigint"),
                    }
                    append_batch(late_df.withColumns(audit_cols), self._rows, batch)
            finally:
                output_df.unpersist()
            log_format = "delivery %d: %d late rows missed %d windows"
            log.log(
                logging.WARNING if num_late else logging.INFO,
                log_format,
                batch_no,
                num_late,
                total_missed or 0,
            )

        return start_foreach_batch(
            combined_df,
            route_batch,
            run,
            {**settings, "keeps_late": True},
            cached=False,
        )

    def hand_over(self, run: RunConfig, after: datetime | None) -> None:
        """Record that ``run`` recomputes the windows starting after ``after``, or all if None.

        Late rows stored by earlier jobs are then excluded from those windows to avoid double counts.
        """
        marker_path = self._take_overs / f"{run.job_id(self._spark)}.json"
        if not marker_path.exists():
            timestamps = run.first_started(self._spark), after
            marker_path.publish_json([ts and ts.isoformat() for ts in timestamps])

    def read(self) -> DataFrame:
        """Return all late rows with their originating job, micro-batch and missed windows."""
        return read_batches(self._spark, self._rows, LATE_MENTIONS_SCHEMA)

    def losses(self) -> DataFrame:
        """Count ``late_rows`` and ``missed_windows`` per job and ``delivery`` with late data."""
        return (
            self.read()
            .groupBy("job_started", "delivery")
            .agg(
                F.count("*").alias("late_rows"),
                F.sum(F.size("missed")).alias("missed_windows"),
            )
        )

    def start_repair(self, run: RunConfig) -> StreamingQuery:
        """Incrementally count unprocessed late rows. Can run concurrently with the counting job.

        Raises ValueError if earlier repairs used a different checkpoint, since the same rows would
        be counted twice.
        """
        job_id = run.job_id(self._spark)
        if self._recovered.notes().get("job", job_id) != job_id:
            raise ValueError(
                f"these counts were not repaired with the checkpoint {run.checkpoint}"
            )
        late_df = read_batches(
            self._spark, self._rows, LATE_MENTIONS_SCHEMA, streaming=True
        )
        unit_count = F.lit(1).cast("bigint").alias("mention_count")
        increments = late_df.select(
            "job_started", F.inline("missed"), "entity", "entity_type", unit_count
        )

        def write_batch(counts: DataFrame, batch: str) -> None:
            self._recovered.add(counts, batch, notes={"job": job_id})

        return start_foreach_batch(
            increments, write_batch, run, {"job": "repair"}, cached=False
        )

    def recovered(self) -> DataFrame:
        """Return the window counts recovered from late rows so far."""
        if not self._recovered.segments.exists():
            return self._spark.createDataFrame([], WINDOW_COUNTS_SCHEMA)
        counts = self._recovered.read()
        for marker_path in self._take_overs.glob("*.json"):
            job_started, after = (
                F.lit(ts).cast("timestamp") for ts in marker_path.read_json()
            )
            counts = counts.filter(
                (counts.job_started >= job_started) | (counts.window_start <= after)
            )
        return _sum_counts(counts.drop("job_started"))


class RepairableCounts:
    """A store of window counts that supports backfilling late mentions.

    Counts for closed windows are never rewritten. Recovered counts are stored separately and added
    on read, so the cost of a repair is proportional to the number of late rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, windowing: Windowing = Windowing()
    ) -> None:
        self._spark = spark
        self._on_time = f"{path}/on-time"
        self._windowing = windowing
        self.late = LateMentions(spark, f"{path}/late")

    def start(self, mentions: DataFrame, run: RunConfig) -> StreamingQuery:
        """Write each window's counts once it closes, and route late rows to the side output."""

        def write_batch(counts: DataFrame, batch: str) -> None:
            append_batch(counts, self._on_time, batch)

        settings = {"job": "repairable counts", **asdict(self._windowing)}
        return self.late.start_counting(
            mentions, write_batch, run, self._windowing, settings
        )

    def read(self) -> DataFrame:
        """Return the ``on_time``, ``recovered`` and total mention counts per window and entity."""
        count, zero = F.col("mention_count"), F.lit(0)
        on_time_df = read_batches(self._spark, self._on_time, WINDOW_COUNTS_SCHEMA)
        combined_df = on_time_df.withColumns(
            {"on_time": count, "recovered": zero}
        ).unionByName(
            self.late.recovered().withColumns({"on_time": zero, "recovered": count})
        )
        sum_exprs = (
            F.sum(name).alias(name)
            for name in ("on_time", "recovered", "mention_count")
        )
        return combined_df.groupBy(*COUNT_KEY).agg(*sum_exprs)
