"""Stage 2: extract entities from article messages and count them in event-time windows."""

from __future__ import annotations

from dataclasses import asdict
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from namepulse.functions.times import to_interval_string, to_micros
from namepulse.operators.article_messages import decode_articles
from namepulse.operators.count_messages import decode_counts, encode_counts
from namepulse.operators.extraction import Extractor, select_article_texts
from namepulse.operators.windows import count_stream_by_window, count_by_window
from namepulse.schemas import COUNT_KEY
from namepulse.settings import COUNTS_TOPIC, MAX_TEXT_CHARS, Windowing
from namepulse.sources.topics import Broker
from namepulse.sources.versioned import MergeOnReadTable, VersionedTable
from namepulse.streaming.lateness import LateMentions
from namepulse.streaming.runner import (
    RunConfig,
    session_settings,
    start_foreach_batch,
    start_table_sink,
)

_EPOCH = datetime.fromtimestamp(0, UTC)

# Spark's default aggregation for collect_set falls back to sorting after 128 groups anyway, but
# then stores each row's key twice. Using sort-based aggregation from the start takes less memory.
_SORT_AGGREGATE_SETTINGS = {"spark.sql.execution.useObjectHashAggregateExec": "false"}


def extract_message_mentions(
    messages: DataFrame,
    extractor: Extractor,
    max_chars: int | None = MAX_TEXT_CHARS,
    after: datetime | None = None,
) -> DataFrame:
    """Return the entity mentions in each decodable message, with ``message_id`` and ``fetched_at``.

    If ``after`` is set, articles fetched at or before it are filtered out before extraction.
    """
    articles = decode_articles(messages, ["fetched_at", "headline", "body"])
    if after is not None:
        articles = articles.filter(F.col("fetched_at") > F.lit(after))
    return extractor.mentions(
        select_article_texts(articles, "message_id", "fetched_at", max_chars=max_chars)
    )


def start_counting(
    messages: DataFrame,
    extractor: Extractor,
    broker: Broker,
    run: RunConfig,
    windowing: Windowing = Windowing(),
    max_chars: int | None = MAX_TEXT_CHARS,
    late: LateMentions | None = None,
    after: datetime | None = None,
) -> StreamingQuery:
    """Start the main job: extract mentions and pass them to ``start_publishing_counts``."""
    mentions = extract_message_mentions(messages, extractor, max_chars, after)
    if late:
        # The aggregation and the side output reuse this shuffle, so extraction runs only once.
        num_partitions = messages.sparkSession.sparkContext.defaultParallelism
        mentions = mentions.drop("message_id").repartition(num_partitions)
    return start_publishing_counts(mentions, broker, run, windowing, late, after)


def start_publishing_counts(
    mentions: DataFrame,
    broker: Broker,
    run: RunConfig,
    windowing: Windowing = Windowing(),
    late: LateMentions | None = None,
    after: datetime | None = None,
) -> StreamingQuery:
    """Publish the counts of each window once, when it closes.

    Late mentions are written to ``late`` if provided, and dropped otherwise. If ``after`` is set,
    only windows that start after it are counted; see ``resume_point``.
    """

    def publish_batch(counts: DataFrame, batch: str) -> None:
        broker.publish(
            encode_counts(counts.withColumn("emitted_at", F.current_timestamp())), batch
        )

    if after is not None:
        mentions = mentions.filter(F.col("fetched_at") > F.lit(after))
    settings = {"job": "count", **asdict(windowing)}
    if late:
        return late.start_counting(
            mentions, publish_batch, run, windowing, settings, after
        )
    counts = count_stream_by_window(mentions, windowing, after=after)
    return start_foreach_batch(counts, publish_batch, run, settings, cached=False)


def resume_point(
    spark: SparkSession, broker: Broker, run: RunConfig
) -> datetime | None:
    """Return the latest ``window_start`` published by a stopped job, or None if there is none.

    Windows close in start-time order, so all windows up to this one have been published and no
    later one has. Pass the result as ``after`` to a job that replays the retained input from the
    beginning to rebuild the open windows, with any window length and without the old checkpoint.
    The value is persisted with ``run`` so that it is stable across restarts.

    Messages that are incomplete or have invalid window bounds are ignored.
    """

    def get_latest_window_start() -> int | None:
        counts = decode_counts(
            broker.read(COUNTS_TOPIC), [*COUNT_KEY, "mention_count"], "bigint"
        )
        window_start = F.col("window_start")
        valid_counts = counts.filter(window_start < F.col("window_end"))
        return valid_counts.agg(F.max(F.unix_micros(window_start))).first()[0]

    resume_micros = run.remembered(spark, "resume-point.json", get_latest_window_start)
    return (
        None
        if resume_micros is None
        else _EPOCH + timedelta(microseconds=resume_micros)
    )


def recount(
    messages: DataFrame,
    extractor: Extractor,
    output_table: VersionedTable,
    windowing: Windowing,
    max_chars: int | None = MAX_TEXT_CHARS,
) -> None:
    """Recompute all windows from retained messages in batch, overwriting any previous recount.

    No messages are dropped as late, and the streaming job's checkpoint and topic are unaffected.
    """
    output_table.replace(
        count_by_window(
            extract_message_mentions(messages, extractor, max_chars), windowing
        )
    )


def start_counting_mentions(
    mentions: DataFrame,
    path: str,
    run: RunConfig,
    windowing: Windowing = Windowing(),
    once_per: str | None = None,
) -> StreamingQuery:
    """Count pre-extracted mentions and append each closed window to the table at ``path``."""
    counts = count_stream_by_window(mentions, windowing, once_per)
    settings = {"job": "count mentions", "once_per": once_per, **asdict(windowing)}
    with session_settings(
        mentions.sparkSession, _SORT_AGGREGATE_SETTINGS if once_per else {}
    ):
        return start_table_sink(counts, path, run, settings)


def _get_latest_revisions(counts: DataFrame) -> DataFrame:
    """Return the latest count per key. Counts only increase, so the maximum is the latest."""
    return counts.groupBy(*COUNT_KEY).agg(F.max("mention_count").alias("mention_count"))


class ProvisionalCounts:
    """A table of window counts that includes open windows and updates them as data arrives."""

    def __init__(
        self, spark: SparkSession, path: str, windowing: Windowing = Windowing()
    ) -> None:
        self._table = MergeOnReadTable(spark, path, _get_latest_revisions)
        self._windowing = windowing

    def start(self, mentions: DataFrame, run: RunConfig) -> StreamingQuery:
        """Upsert the counts changed by each micro-batch. Final windows are evicted from state."""
        watermarked = mentions.withWatermark(
            "fetched_at", to_interval_string(self._windowing.delay)
        )
        max_event_time = F.max(F.unix_micros("fetched_at")).alias("newest")
        counts = count_by_window(watermarked, self._windowing, extra=[max_event_time])
        settings = {"job": "provisional counts", **asdict(self._windowing)}
        return start_foreach_batch(counts, self._upsert, run, settings, mode="update")

    def _upsert(self, updates: DataFrame, batch: str) -> None:
        event_times = [
            updates.agg(F.max("newest")).first()[0],
            self._table.notes().get("newest"),
        ]
        max_event_time = max((ts for ts in event_times if ts is not None), default=None)
        self._table.add(updates.drop("newest"), batch, notes={"newest": max_event_time})

    def read(self) -> DataFrame:
        """Return the latest counts, with ``is_final`` marking windows that can no longer change."""
        watermark = F.lit(self._table.notes().get("newest")) - to_micros(
            self._windowing.delay
        )
        is_final = F.unix_micros("window_end") <= watermark
        return self._table.read().withColumn("is_final", is_final)
