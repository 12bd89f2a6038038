"""Event-time and UTC calendar expressions, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    raise_error,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from trendlens.functions.durations import DAY, HOUR, Duration, to_seconds

_LOCAL_TIME_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
)
_ZONE_OFFSET_PATTERN = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)"


def parse_time(text: Column, strict: bool = False) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset.

    Invalid input returns null, or fails the job if ``strict``. The format is validated first because
    a plain cast would also accept a bare year, or a bare time of day (using the current date).
    """
    with_offset = when(
        text.rlike(rf"{_LOCAL_TIME_PATTERN}\z"), concat(text, lit("Z"))
    ).when(text.rlike(rf"{_LOCAL_TIME_PATTERN}{_ZONE_OFFSET_PATTERN}\z"), text)
    parsed = with_offset.try_cast("timestamp")
    if not strict:
        return parsed
    parse_error = raise_error(concat(lit("Unreadable event time: "), text))
    return coalesce(parsed, when(text.isNotNull(), parse_error))


def shift_time(time: Column | str, seconds: int) -> Column:
    """Shift a timestamp by elapsed seconds, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(time) + seconds * 1_000_000)


def floor_to(value: Column, step: int | Column) -> Column:
    """Round ``value`` down to a multiple of ``step``, toward negative infinity."""
    return value - pmod(value, lit(step))


def bucket_seconds(time: Column | str, length: Duration) -> Column:
    """Return the start, in epoch seconds, of the epoch-aligned bucket containing ``time``."""
    return floor_to(unix_seconds(time), to_seconds(length))


def time_bucket(time: Column | str, length: Duration) -> Column:
    """Return the start timestamp of the epoch-aligned bucket containing ``time``."""
    return timestamp_seconds(bucket_seconds(time, length))


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date((bucket_seconds(time, DAY) / DAY).cast("int"))


def utc_week(time: Column | str) -> Column:
    """Return the first day (Monday) of a timestamp's UTC week."""
    return trunc(utc_date(time), "week")


def utc_month(time: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(time), "month")


def utc_hour_of_day(time: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (pmod(unix_seconds(time), lit(DAY)) / HOUR).cast("int")
