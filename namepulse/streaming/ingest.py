"""Stage 1: convert news service responses from the landing zone into article messages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from namepulse.functions.payloads import to_json_line
from namepulse.operators.article_messages import encode_articles
from namepulse.operators.feed import (
    parse_responses,
    validate_responses,
    to_articles,
    with_item_counts,
)
from namepulse.settings import FEED_REJECTS_TOPIC
from namepulse.sources.landing import Backlog, Landing
from namepulse.sources.location import StoragePath
from namepulse.sources.topics import Broker
from namepulse.streaming.runner import RunConfig, start_foreach_batch, start_broker_sink

log = logging.getLogger(__name__)

ORIGIN_HEADERS_SCHEMA = "poll_id bigint, item_no int"
_ORIGIN_COLUMNS = ("poll_id", "item_no")


def start_ingest(
    polls: Landing | DataFrame, broker: Broker, run: RunConfig, quarantine: bool = False
) -> StreamingQuery:
    """Publish one message per complete item, with its ``poll_id`` and ``item_no`` as headers.

    Failed responses and incomplete items are skipped or, if ``quarantine`` is set, sent to the
    rejects topic with the reason. Per-batch metrics report the number of failed polls and of items
    fetched and published.

    A ``Landing`` is published in bounded chunks (deliveries), in polling order. A streaming
    DataFrame is published as it arrives, without a shuffle. Both modes are stateless.
    """
    if isinstance(polls, Landing):
        return _start_ordered_ingest(polls, broker, run, quarantine)
    return start_broker_sink(
        _messages(polls, "ingest", quarantine), broker, run, {"job": "ingest"}
    )


def _messages(
    polls: DataFrame, observation: Observation | str, quarantine: bool
) -> DataFrame:
    responses = parse_responses(polls)
    observed_responses = with_item_counts(responses).observe(
        observation,
        F.count("*").alias("polls"),
        F.count_if(F.col("outcome") != "ok").alias("failed_polls"),
        F.sum("fetched").alias("fetched"),
        F.sum("published").alias("published"),
    )
    messages = encode_articles(to_articles(observed_responses), headers=_ORIGIN_COLUMNS)
    if not quarantine:
        return messages
    rejects = validate_responses(responses).filter(F.col("reason").isNotNull())
    payload = to_json_line("source", "reason", "raw")
    return messages.union(
        rejects.select(F.lit(FEED_REJECTS_TOPIC), payload, *_ORIGIN_COLUMNS)
    )


def _start_ordered_ingest(
    landing: Landing, broker: Broker, run: RunConfig, quarantine: bool
) -> StreamingQuery:
    """Read all newly landed data as one micro-batch and publish it one delivery at a time.

    Delivery boundaries and completion markers are stored in the checkpoint, so a restart resumes
    partway through a backlog, even if the limits have changed.
    """
    spark, dirs_to_clean = landing.spark, []

    def publish_batch(arrivals: DataFrame, batch: str) -> None:
        while dirs_to_clean:
            dirs_to_clean.pop().remove()
        progress_dir = StoragePath(spark, run.checkpoint) / f"backlogs/{batch}"
        if not progress_dir.exists():
            dirs_to_clean.append(progress_dir)
        plan = run.remembered(
            spark, f"backlogs/{batch}/plan.json", lambda: landing.cut(arrivals)
        )
        backlog = Backlog(*plan)
        for index in range(backlog.deliveries):
            commit_marker = progress_dir / f"{index}.json"
            observation = Observation()
            if not commit_marker.exists():
                messages = _messages(
                    landing.delivery(backlog, index), observation, quarantine
                )
                broker.publish(messages, f"{batch}-{index:09d}")
                commit_marker.publish_json(observation.get)
                log.info(
                    "delivery %d of %d: %s",
                    index + 1,
                    backlog.deliveries,
                    observation.get,
                )

    return start_foreach_batch(
        landing.arrivals(), publish_batch, run, {"job": "ingest"}, cached=False
    )
