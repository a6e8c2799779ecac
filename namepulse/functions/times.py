"""Timestamp parsing, formatting and truncation, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def period_number(time: Column | str, period: timedelta) -> Column:
    """Return the index of the period containing ``time``: 0 at the epoch, negative before it."""
    epoch_micros = F.unix_micros(time)
    period_micros = F.lit(to_micros(period))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def period_start(period_index: Column, period: timedelta) -> Column:
    return F.timestamp_micros(period_index * to_micros(period))


def floor_time(time: Column | str, period: timedelta) -> Column:
    return period_start(period_number(time, period), period)


def shift_time(time: Column | str, offset: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(time) + to_micros(offset))


def utc_day(time: Column | str) -> Column:
    return F.date_from_unix_date(period_number(time, DAY).cast("int"))


def _format_utc(time: Column | str) -> Column:
    """Format as ``2025-03-01 00:04:07.6``. ``date_format`` would use the session time zone."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(time), epoch).cast("string")


def format_window_time(time: Column | str) -> Column:
    """Format a timestamp in UTC as ``2025-03-01 00:02:00``."""
    return F.substring_index(_format_utc(time), ".", 1)


def emission_time_text(time: Column | str) -> Column:
    """Format a timestamp in UTC as ``2025-03-01 00:04:07.600``."""
    millis = F.pmod(period_number(time, timedelta(milliseconds=1)), F.lit(1000))
    return F.concat(
        format_window_time(time), F.lit("."), F.lpad(millis.cast("string"), 3, "0")
    )


def fetch_time_text(time: Column | str) -> Column:
    """Format a timestamp in UTC as ``2025-03-04T00:00:07Z``."""
    return F.concat(
        F.replace(format_window_time(time), F.lit(" "), F.lit("T")), F.lit("Z")
    )


def hour_text(time: Column | str) -> Column:
    """Format a timestamp in UTC as ``2025-03-04T06``."""
    return F.substring_index(fetch_time_text(time), ":", 1)


def parse_fetch_time(text: Column) -> Column:
    """Parse ``2025-03-04T00:00:07Z``, or an offset like ``+05`` or ``-0530`` for Z; else null."""
    is_valid_format = text.rlike(
        rf"{_DATE_PATTERN}T{_TIME_PATTERN}(Z|[+-]\d\d(\d\d)?)\z"
    )
    return F.when(is_valid_format, text).try_cast("timestamp")


def parse_count_time(text: Column) -> Column:
    """Parse ``2025-03-01 00:02:00`` as UTC, or ISO-8601 with a UTC offset; else null.

    Both formats allow fractional seconds.
    """
    is_naive = text.rlike(rf"{_DATE_PATTERN} {_TIME_PATTERN}(\.\d+)?\z")
    has_offset = text.rlike(
        rf"{_DATE_PATTERN}T{_TIME_PATTERN}(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
    )
    return (
        F.when(is_naive, F.concat(text, F.lit("Z")))
        .when(has_offset, text)
        .try_cast("timestamp")
    )
