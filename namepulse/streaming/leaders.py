"""Stage 4: incrementally updated rankings over streams of counts and mentions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from namepulse.functions.times import DAY, HOUR, to_micros, period_number
from namepulse.operators.count_messages import coerce_counts, decode_counts
from namepulse.operators.ranking import (
    sum_counts_by_entity,
    get_top_entities,
    get_top_rows_per_group,
)
from namepulse.operators.sketches import merge_heavy_hitters
from namepulse.operators.windows import count_stream_by_window
from namepulse.settings import TOP_N, Windowing
from namepulse.sources.tables import append_batch
from namepulse.sources.versioned import VersionedTable
from namepulse.streaming.runner import (
    RunConfig,
    parse_batch_number,
    start_foreach_batch,
)

# Number of candidate entities tracked in addition to the top N.
SPARE_CONTENDERS = 100

_RANKING_SCHEMA = pa.schema(
    {"rank": pa.int32(), "entity": pa.string(), "total": pa.int64()}
)
WINDOW_TOP_N_SCHEMA = "window_start timestamp, window_end timestamp, rank int, entity string, total bigint"


def _get_top_entities(
    totals: DataFrame, count: int, first: Sequence[str] = ()
) -> list[list]:
    """Return the top entities as ``[-total, entity]`` pairs, prioritizing those in ``first``."""
    priority_order = [F.col("entity").isin(first).desc()] if first else []
    top_df = totals.orderBy(*priority_order, F.desc("total"), "entity").limit(count)
    return [
        [-total, entity] for entity, total in top_df.select("entity", "total").collect()
    ]


def _merge_totals_with_state(
    updated_totals: DataFrame, run: RunConfig, batch: str
) -> DataFrame:
    """Return the totals from the previous micro-batch's state with ``updated_totals`` upserted."""
    reader = updated_totals.sparkSession.read.format("statestore")
    state_df = reader.option("batchId", parse_batch_number(batch) - 1).load(
        run.checkpoint
    )
    previous_totals = state_df.select("key.entity", F.col("value.sum").alias("total"))
    return previous_totals.join(updated_totals, "entity", "left_anti").unionByName(
        updated_totals
    )


def start_live_ranking(
    messages: DataFrame,
    ranking: VersionedTable,
    run: RunConfig,
    n: int = TOP_N,
    count_type: str = "bigint",
) -> StreamingQuery:
    """Overwrite ``ranking`` with the all-time top ``n`` after each micro-batch of count messages.

    The cost of a batch scales with the number of entities it updates. These are compared with the
    current top candidates, which are stored with the ranking along with a cutoff: the best entry
    outside the candidate set. All totals are read from Spark's state store only if negative counts
    push the top ``n`` down to that cutoff.
    """
    spark = messages.sparkSession
    capacity = n + SPARE_CONTENDERS

    def select_candidates(
        updated_totals: DataFrame, batch: str
    ) -> tuple[list[list], list[list]]:
        metadata = ranking.notes()
        candidates = metadata.get("contenders", [])
        cutoff = metadata.get("best_of_rest", [])
        updates = _get_top_entities(
            updated_totals, 2 * capacity + 1, first=[entity for _, entity in candidates]
        )
        scores = {entity: score for score, entity in candidates + updates}
        ranked = sorted([score, entity] for entity, score in scores.items())
        if cutoff and ranked[n - 1] >= cutoff[0]:
            ranked = _get_top_entities(
                _merge_totals_with_state(updated_totals, run, batch), capacity + 1
            )
            cutoff = []
        return ranked[:capacity], sorted(cutoff + ranked[capacity:])[:1]

    def refresh_ranking(updated_totals: DataFrame, batch: str) -> None:
        try:
            candidates, cutoff = select_candidates(updated_totals.persist(), batch)
        finally:
            updated_totals.unpersist()
        top_records = [
            {"rank": rank, "entity": entity, "total": -score}
            for rank, (score, entity) in enumerate(candidates[:n], start=1)
        ]
        ranking_df = spark.createDataFrame(
            pa.Table.from_pylist(top_records, _RANKING_SCHEMA)
        )
        metadata = {"contenders": candidates, "best_of_rest": cutoff}
        ranking.replace(ranking_df.coalesce(1), batch=batch, notes=metadata)

    totals = sum_counts_by_entity(coerce_counts(messages, count_type))
    settings = {"job": "live ranking", "n": n}
    return start_foreach_batch(
        totals, refresh_ranking, run, settings, mode="update", cached=False
    )


class SlidingTopN:
    """Maintains the top ``n`` over a sliding window of ``span`` ending at the latest emission time.

    Sums per entity and emission time are stored in hourly partitions. Each micro-batch rewrites
    only the affected partitions and drops expired ones, regardless of message arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        span: timedelta = DAY,
        n: int = TOP_N,
        count_type: str = "bigint",
    ) -> None:
        self.recent = VersionedTable(spark, f"{path}/recent", "hour")
        self.ranking = VersionedTable(spark, f"{path}/ranking")
        self._span = span
        self._n = n
        self._count_type = count_type

    def start(self, messages: DataFrame, run: RunConfig) -> StreamingQuery:
        required_columns = ["entity", "emitted_at", "mention_count"]
        counts = decode_counts(messages, required_columns, self._count_type).select(
            *required_columns
        )
        settings = {"job": "moving ranking", "span": self._span}
        return start_foreach_batch(counts, self._refresh, run, settings)

    def _refresh(self, counts: DataFrame, batch: str) -> None:
        def aggregate_counts(df: DataFrame) -> DataFrame:
            totals = sum_counts_by_entity(df, "hour", "emitted_at")
            return totals.withColumnRenamed("total", "mention_count")

        emitted_micros = F.unix_micros("emitted_at")
        latest_times = [
            counts.agg(F.max(emitted_micros)).first()[0],
            self.recent.notes().get("as_of"),
        ]
        as_of = max((ts for ts in latest_times if ts is not None), default=None)
        window_start = (as_of or 0) - to_micros(self._span)
        updates = counts.withColumn("hour", period_number("emitted_at", HOUR))
        updates = updates.filter(emitted_micros > window_start)
        expired_hours = [
            hour
            for hour in self.recent.partitions()
            if int(hour) < window_start // to_micros(HOUR)
        ]
        self.recent.merge(
            updates,
            aggregate_counts,
            expired=expired_hours,
            batch=batch,
            notes={"as_of": as_of},
        )
        top_df = get_top_entities(
            self.recent.read(), self._n, where=emitted_micros > window_start
        )
        as_of_col = F.timestamp_micros(F.lit(as_of).cast("bigint")).alias("as_of")
        self.ranking.replace(top_df.select(as_of_col, "*"), batch=batch)


def start_window_leaders(
    mentions: DataFrame,
    path: str,
    run: RunConfig,
    windowing: Windowing = Windowing(),
    n: int = TOP_N,
) -> StreamingQuery:
    """Append each window's top ``n`` to ``path``. A window's rows are all emitted in one batch."""

    def write_top_entities(finalized_counts: DataFrame, batch: str) -> None:
        window_columns = ["window_start", "window_end"]
        totals = finalized_counts.withColumnRenamed("mention_count", "total")
        top_df = get_top_rows_per_group(totals, window_columns, "total", n)
        append_batch(
            top_df.select(*window_columns, "rank", "entity", "total"), path, batch
        )

    counts = count_stream_by_window(mentions, windowing, by=["entity"])
    settings = {"job": "window leaders", **asdict(windowing)}
    return start_foreach_batch(counts, write_top_entities, run, settings, cached=False)


class HeavyHitters:
    """Tracks entities with a mention share of at least 2 * ``error`` in 2 / ``error`` counters.

    Entities with a share below ``error`` are never reported, and estimates undercount by at most
    ``error`` / 2 of all mentions. The stored sketch does not grow with entity cardinality.
    """

    def __init__(self, spark: SparkSession, path: str, error: float = 0.001) -> None:
        self.summary = VersionedTable(spark, path)
        self._error = error
        self._counters = round(2 / error)

    def start(self, mentions: DataFrame, run: RunConfig) -> StreamingQuery:
        settings = {"job": "heavy names", "counters": self._counters}
        return start_foreach_batch(
            mentions.select("entity"), self._add, run, settings, cached=False
        )

    def _add(self, mentions: DataFrame, batch: str) -> None:
        if self.summary.has_applied(batch):
            return
        counts = (
            mentions.groupBy("entity").agg(F.count("*").alias("estimate")).persist()
        )
        try:
            batch_total = counts.agg(F.sum("estimate")).first()[0] or 0
            merged = (
                counts.union(self.summary.read()) if self.summary.exists() else counts
            )
            self.summary.replace(
                merge_heavy_hitters(merged, self._counters),
                batch=batch,
                notes={
                    "mentions": self.summary.notes().get("mentions", 0) + batch_total
                },
            )
        finally:
            counts.unpersist()

    def read(self) -> DataFrame:
        total = self.summary.notes()["mentions"]
        heavy_hitters = self.summary.read().filter(
            F.col("estimate") >= self._error * total
        )
        return heavy_hitters.withColumn("total_mentions", F.lit(total).cast("bigint"))
