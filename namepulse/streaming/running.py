"""Publish updates to running (non-windowed) counts and store the latest count per entity.

Each message contains ``entity``, ``entity_type``, the cumulative ``count``, the emission time
``trigger_at``, and ``since``, the time at which the counting job was first started.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from namepulse.functions.payloads import (
    to_json_line,
    string_struct_type,
    decode_utf8,
    whole_number,
    with_parsed_json,
)
from namepulse.functions.times import emission_time_text, parse_count_time
from namepulse.operators.extraction import Extractor
from namepulse.settings import RUNNING_COUNTS_TOPIC, MAX_TEXT_CHARS
from namepulse.sources.topics import Broker
from namepulse.sources.versioned import MergeOnReadTable
from namepulse.streaming.counting import extract_message_mentions
from namepulse.streaming.indexing import print_records
from namepulse.streaming.runner import RunConfig, start_foreach_batch, start_broker_sink

LATEST_COUNTS_SCHEMA = "entity string, entity_type string, since timestamp, mention_count bigint, emitted_at timestamp"

_PAYLOAD_FIELDS = ("entity", "entity_type", "count", "trigger_at", "since")


def start_running_counts(
    messages: DataFrame,
    extractor: Extractor,
    broker: Broker,
    run: RunConfig,
    max_chars: int | None = MAX_TEXT_CHARS,
) -> StreamingQuery:
    """Maintain a running count per entity and publish the updated counts on each trigger."""
    mentions = extract_message_mentions(messages, extractor, max_chars)
    time_columns = {
        "trigger_at": emission_time_text(F.current_timestamp()),
        "since": emission_time_text(F.lit(run.first_started(messages.sparkSession))),
    }
    counts = mentions.groupBy("entity", "entity_type").count().withColumns(time_columns)
    updates = counts.select(
        F.lit(RUNNING_COUNTS_TOPIC).alias("topic"),
        to_json_line(*_PAYLOAD_FIELDS).alias("value"),
    )
    return start_broker_sink(
        updates, broker, run, {"job": "running counts"}, mode="update"
    )


def decode_running_counts(messages: DataFrame) -> DataFrame:
    """Parse each message into a ``LATEST_COUNTS_SCHEMA`` row. Unparseable fields become null.

    A missing ``since`` defaults to the emission time, so the message is treated as a counter reset.
    """
    payload = F.col("sent")
    emitted_at = parse_count_time(payload["trigger_at"])
    return with_parsed_json(
        messages, "sent", decode_utf8("payload"), string_struct_type(_PAYLOAD_FIELDS)
    ).select(
        "sent.entity",
        "sent.entity_type",
        F.coalesce(parse_count_time(payload["since"]), emitted_at).alias("since"),
        whole_number(payload["count"], "bigint").alias("mention_count"),
        emitted_at.alias("emitted_at"),
    )


def latest_running_counts(counts: DataFrame) -> DataFrame:
    """Return the latest count per entity, tolerating out-of-order and duplicate messages.

    Counts increase monotonically within a job, so the largest is the latest even if the clock moved
    backwards. Counts from a job with a later ``since`` take precedence, even if they are smaller.
    """
    latest = F.max(F.struct("since", "mention_count", "emitted_at")).alias("latest")
    key_columns = ["entity", "entity_type"]
    return counts.groupBy(*key_columns).agg(latest).select(*key_columns, "latest.*")


class LatestCounts:
    """A table of the latest running count per entity. Each batch upserts only its own entities."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._table = MergeOnReadTable(spark, path, latest_running_counts)

    def start(
        self, messages: DataFrame, run: RunConfig, echo: bool = False
    ) -> StreamingQuery:
        """Store running counts as they arrive; with ``echo``, also print each stored record.

        Messages without an entity or an integer count are skipped and counted in the batch report.
        """

        def write_batch(counts: DataFrame, batch: str) -> None:
            self._table.add(counts, batch)
            if echo:
                print_records(latest_running_counts(counts))

        is_valid = F.col("entity").isNotNull() & F.col("mention_count").isNotNull()
        counts = decode_running_counts(messages).observe(
            "running counts", F.count_if(~is_valid).alias("unusable_messages")
        )
        settings = {"job": "latest counts"}
        return start_foreach_batch(
            counts.filter(is_valid), write_batch, run, settings, cached=echo
        )

    def read(self) -> DataFrame:
        if self._table.segments.exists():
            return self._table.read()
        return self._spark.createDataFrame([], LATEST_COUNTS_SCHEMA)
