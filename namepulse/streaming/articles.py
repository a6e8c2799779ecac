"""Article stream jobs: dead-letter routing, re-poll deduplication, stories and response joins."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from namepulse.functions.times import (
    to_interval_string,
    to_micros,
    period_number,
    shift_time,
)
from namepulse.operators.article_messages import route_dead_letters
from namepulse.operators.skew import deduplicate_within_batches
from namepulse.operators.stories import (
    to_story_rows,
    combine_story_rows,
    find_session_starts,
)
from namepulse.sources.tables import append_batch
from namepulse.sources.topics import Broker
from namepulse.sources.versioned import MergeOnReadTable, VersionedTable
from namepulse.streaming.runner import (
    RunConfig,
    start_foreach_batch,
    start_broker_sink,
    start_table_sink,
)

DEAD_LETTER_HEADERS_SCHEMA = "message_id bigint, reason string"
MATCHED_RESPONSES_SCHEMA = "event_id string, tagged_at timestamp, span_count int, url string, fetched_at timestamp"

# Longer periods replicate fewer responses; shorter ones spread a hot key over more time buckets.
_WAITS_PER_PERIOD = 5


def start_dead_letters(
    messages: DataFrame, broker: Broker, run: RunConfig
) -> StreamingQuery:
    """Route each message, unchanged, to either the clean topic or the dead-letter topic."""
    return start_broker_sink(
        route_dead_letters(messages), broker, run, {"job": "dead letters"}
    )


class RepollDeduplicator:
    """Drops articles whose URL was seen in the preceding ``gap``. Requires time-ordered input.

    Spark's streaming deduplication expires a URL's state even if it keeps recurring, and a custom
    stateful function would process all events for a hot URL in one task. Instead, each micro-batch
    is aggregated in parallel against ``memory``, a small state table of the URLs seen within the
    last ``gap``.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = timedelta(minutes=2)
    ) -> None:
        self.output = f"{path}/articles"
        self.memory = VersionedTable(spark, f"{path}/memory")
        self._gap = gap

    def start(self, articles: DataFrame, run: RunConfig) -> StreamingQuery:
        settings = {"job": "re-poll filter", "gap": self._gap}
        return start_foreach_batch(articles, self._filter, run, settings)

    def _filter(self, articles: DataFrame, batch: str) -> None:
        # State is committed last, so any batch recorded there has already been written out.
        if self.memory.has_applied(batch):
            return
        fetches = articles.select("url", "fetched_at")
        state_df = self.memory.read() if self.memory.exists() else fetches.limit(0)
        append_batch(
            find_session_starts(articles, state_df, self._gap), self.output, batch
        )
        fetches = fetches.union(state_df)
        fetched_micros = F.unix_micros("fetched_at")
        max_fetched_micros = fetches.agg(F.max(fetched_micros)).first()[0] or 0
        recent_fetches = fetches.filter(
            fetched_micros >= max_fetched_micros - to_micros(self._gap)
        )
        last_seen = recent_fetches.groupBy("url").agg(
            F.max("fetched_at").alias("fetched_at")
        )
        self.memory.replace(last_seen, batch=batch)


class StoryTable:
    """One current row per URL. Each micro-batch writes only its own stories, merged on read."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = MergeOnReadTable(spark, path, combine_story_rows)

    def start(self, articles: DataFrame, run: RunConfig) -> StreamingQuery:
        stories = to_story_rows(articles)
        return start_foreach_batch(
            stories, self.table.add, run, {"job": "stories"}, cached=False
        )

    def read(self) -> DataFrame:
        return self.table.read()


def start_matching_answers(
    articles: DataFrame,
    answers: DataFrame,
    path: str,
    run: RunConfig,
    wait: timedelta = timedelta(minutes=2),
    delay: timedelta = timedelta(minutes=2),
) -> StreamingQuery:
    """Join articles to successful recognizer responses within ``wait`` and append the matches.

    Both streams are deduplicated before the join to prevent fan-out. The time-range condition lets
    Spark evict a buffered row from state once the other stream has advanced past it.
    """

    def deduplicate(df: DataFrame, time_col: str) -> DataFrame:
        return (
            deduplicate_within_batches(df)
            .withWatermark(time_col, to_interval_string(delay))
            .dropDuplicates()
        )

    events = deduplicate(articles.select("event_id", "url", "fetched_at"), "fetched_at")
    span_count = F.coalesce(F.array_size("spans"), F.lit(0)).alias("span_count")
    responses = answers.filter(F.col("failure").isNull()).select(
        F.col("event_id").alias("answered_id"), "tagged_at", span_count
    )
    responses = deduplicate(responses, "tagged_at")
    # Add the fetch period to the join key to reduce skew from events with many responses. Only
    # responses within ``wait`` of a period's start must also be replicated to the previous period.
    period = _WAITS_PER_PERIOD * wait
    events = events.withColumn("period", period_number("fetched_at", period))
    earliest_fetch = shift_time("tagged_at", -wait)
    periods = F.sequence(
        period_number(earliest_fetch, period), period_number("tagged_at", period)
    )
    responses = responses.withColumn("answer_period", F.explode(periods))
    join_condition = (
        (F.col("event_id") == F.col("answered_id"))
        & (F.col("period") == F.col("answer_period"))
        & F.col("tagged_at").between(
            F.col("fetched_at"), F.col("fetched_at") + F.lit(wait)
        )
    )
    matches = events.join(responses, join_condition).select(
        "event_id", "tagged_at", "span_count", "url", "fetched_at"
    )
    settings = {"job": "answers", "wait": wait, "delay": delay, "period": period}
    return start_table_sink(matches, path, run, settings)
