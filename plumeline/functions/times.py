"""Timestamp, UTC hour and UTC date helpers. Results are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    replace,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ZONED_ISO_8601 = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"


def instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a zone offset. Return null for any other text."""
    return when(text.rlike(_ZONED_ISO_8601), text.try_cast("timestamp"))


def to_utc(value: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def to_timestamp_column(value: datetime | Column) -> Column:
    """Convert a datetime to a timestamp literal, or return a column unchanged."""
    return value if isinstance(value, Column) else lit(to_utc(value))


def add_duration(ts: Column, delta: timedelta) -> Column:
    """Add an exact duration to `ts`. Interval arithmetic would be affected by daylight saving."""
    return timestamp_micros(unix_micros(ts) + delta // timedelta(microseconds=1))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from `start` to `end`, including the fractional part."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def window_cutoff(as_of: datetime | Column, lookback: timedelta) -> Column:
    """Return the start of a trailing window: `as_of` minus `lookback`, truncated to seconds."""
    return timestamp_seconds(
        unix_seconds(add_duration(to_timestamp_column(as_of), -lookback))
    )


def format_utc(ts: Column) -> Column:
    """`ts` on the UTC clock, written like 2024-01-30T23:00:00."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_ntz = timestamp_add("SECOND", unix_seconds(ts), epoch)
    # `date_format` would convert via the session time zone and skip the hour in its DST gap.
    return replace(utc_ntz.cast("string"), lit(" "), lit("T"))


def time_bucket_index(ts: Column | str, bucket_width: timedelta) -> Column:
    """Return the index of the time bucket containing `ts`, counted from the Unix epoch."""
    return floor(unix_seconds(ts) / bucket_width.total_seconds())


def epoch_hour(ts: Column | str) -> Column:
    """Convert `ts` to whole hours since the Unix epoch. Consecutive hours differ by one."""
    return time_bucket_index(ts, HOUR)


def hour_start(hour: Column) -> Column:
    """Return the start timestamp of an epoch hour."""
    return timestamp_seconds(hour * 3600)


def epoch_hour_to_date(hour: Column) -> Column:
    """Return the UTC date of an epoch hour."""
    return date_from_unix_date(floor(hour / 24).cast("int"))


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of `ts`."""
    return date_from_unix_date(time_bucket_index(ts, DAY).cast("int"))


def extract_local_date(text: Column) -> Column:
    """Extract the local date from a valid timestamp string, ignoring its zone offset."""
    return substring(text, 1, 10).try_cast("date")


def extract_local_hour(text: Column) -> Column:
    """Extract the local hour (0 to 23) from a valid timestamp string."""
    return substring(text, 12, 2).try_cast("int")
