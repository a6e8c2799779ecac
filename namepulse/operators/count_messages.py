"""Encode, decode and validate the six-field JSON message for a window count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namepulse.functions.payloads import (
    to_json_line,
    string_struct_type,
    decode_utf8,
    is_json_string,
    whole_number,
    with_parsed_json,
)
from namepulse.functions.times import (
    emission_time_text,
    parse_count_time,
    format_window_time,
)
from namepulse.schemas import COUNT_FIELDS
from namepulse.settings import COUNTS_TOPIC, ENTITY_TYPES

_COUNT_MESSAGE_SCHEMA = string_struct_type(COUNT_FIELDS)


def encode_counts(
    counts: DataFrame, headers: Sequence[str] = (), topic: str = COUNTS_TOPIC
) -> DataFrame:
    """Serialize window counts and their ``emitted_at`` to ``topic``, ``value`` and ``headers``."""
    formatted = counts.withColumns(
        {
            "window_start": format_window_time("window_start"),
            "window_end": format_window_time("window_end"),
            "count": F.col("mention_count"),
            "trigger_at": emission_time_text("emitted_at"),
        }
    )
    return formatted.select(
        F.lit(topic).alias("topic"),
        to_json_line(*COUNT_FIELDS).alias("value"),
        *headers,
    )


def _parse_count_messages(messages: DataFrame) -> DataFrame:
    return with_parsed_json(
        messages, "sent", decode_utf8("payload"), _COUNT_MESSAGE_SCHEMA
    )


def coerce_counts(messages: DataFrame, count_type: str = "int") -> DataFrame:
    """Parse every message that is a JSON object, casting ``mention_count`` and ``emitted_at``.

    Unparseable values become null and the row is kept. Window times remain strings. External
    producers guarantee 32-bit counts; counts from this library need ``count_type="bigint"``.
    """
    record = F.col("sent")
    return (
        _parse_count_messages(messages)
        .filter(record.isNotNull())
        .select(
            "message_id",
            "arrived_at",
            "sent.window_start",
            "sent.window_end",
            "sent.entity",
            "sent.entity_type",
            whole_number(record["count"], count_type).alias("mention_count"),
            parse_count_time(record["trigger_at"]).alias("emitted_at"),
        )
    )


def decode_counts(
    messages: DataFrame, required: Sequence[str] = (), count_type: str = "int"
) -> DataFrame:
    """Apply ``coerce_counts``, parse window times and drop rows with a null ``required`` column."""
    counts = coerce_counts(messages, count_type).withColumns(
        {name: parse_count_time(F.col(name)) for name in ("window_start", "window_end")}
    )
    return counts.dropna(subset=list(required)) if required else counts


def find_count_violations(messages: DataFrame) -> DataFrame:
    """Return one row per ``message_id`` and ``problem``. Valid messages are omitted."""
    record = F.col("sent")
    start = parse_count_time(record["window_start"])
    end = parse_count_time(record["window_end"])
    entity = record["entity"]
    validation_rules = {
        "bad_window": end > start,
        "bad_trigger": parse_count_time(record["trigger_at"]).isNotNull(),
        "bad_entity": (entity != "")
        & is_json_string(entity, decode_utf8("payload"), "entity"),
        "bad_type": record["entity_type"].isin(*ENTITY_TYPES),
        "bad_count": whole_number(record["count"]) >= 1,
    }
    violations = [
        F.when(~is_valid.eqNullSafe(True), problem)
        for problem, is_valid in validation_rules.items()
    ]
    problems = F.when(record.isNull(), F.array(F.lit("malformed_json"))).otherwise(
        F.array(*violations)
    )
    return (
        _parse_count_messages(messages)
        .select("message_id", F.explode(problems).alias("problem"))
        .filter(F.col("problem").isNotNull())
    )
