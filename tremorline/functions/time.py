"""Event time and UTC date expressions. All use epoch arithmetic to be independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tremorline.functions.numbers import (
    NOT_AVAILABLE,
    floor_div,
    truncating_div,
    in_range,
)

SECOND_MS = 1_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
WEEK_MS = 7 * DAY_MS

# The first and last millisecond of the years 1 to 9999.
VALID_TIMESTAMP_RANGE_MS = (-62_135_596_800_000, 253_402_300_799_999)


def micros_to_datetime(micros: int) -> datetime:
    """Convert a ``unix_micros`` value to a UTC datetime. Collecting a timestamp directly would use the local time zone."""
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=micros)


def has_event_time() -> Column:
    """Check that the event's ``timestamp`` field is within the valid timestamp range."""
    return in_range("timestamp", *VALID_TIMESTAMP_RANGE_MS)


def event_time() -> Column:
    """Return the event time with millisecond precision, or null if it is missing or invalid."""
    return F.timestamp_millis(F.when(has_event_time(), F.col("timestamp")))


def event_second() -> Column:
    """Return the event time truncated toward the epoch to whole seconds, or null if it is missing or invalid."""
    return F.timestamp_seconds(
        F.when(has_event_time(), truncating_div("timestamp", SECOND_MS))
    )


def event_hour() -> Column:
    """Return the event time floored to the UTC hour, or null if it is missing or invalid."""
    return period_start(event_time(), HOUR_MS)


def period_index(timestamp: Column | str, period_ms: int) -> Column:
    """Return the index of the period containing the timestamp, counted from the epoch."""
    return floor_div(F.unix_millis(timestamp), period_ms)


def period_start(timestamp: Column | str, period_ms: int) -> Column:
    return F.timestamp_millis(period_index(timestamp, period_ms) * period_ms)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_index(timestamp, DAY_MS).cast("int"))


def utc_text(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC, e.g. ``2024-01-30 07:05:09``, or return ``N/A`` for null."""
    second_of_day = F.pmod(period_index(timestamp, SECOND_MS), F.lit(86_400))
    time_text = F.format_string(
        " %02d:%02d:%02d",
        truncating_div(second_of_day, 3_600),
        truncating_div(second_of_day, 60) % 60,
        second_of_day % 60,
    )
    return F.coalesce(
        F.concat(utc_date(timestamp).cast("string"), time_text), F.lit(NOT_AVAILABLE)
    )
