"""Parsing and formatting of fixed-length durations such as ``10 seconds`` or ``7 days``."""

from __future__ import annotations

import re
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    create_map,
    lit,
    lower,
    regexp_extract,
    try_element_at,
    try_multiply,
    when,
)

Duration = str | int | timedelta

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Months and years are not supported because their length varies.
_SECONDS_PER_UNIT = {
    "second": 1,
    "minute": MINUTE,
    "hour": HOUR,
    "day": DAY,
    "week": WEEK,
}
_DURATION_PATTERN = rf" *([0-9]+) +({'|'.join(_SECONDS_PER_UNIT)})s? *"
_FULL_MATCH_PATTERN = rf"(?i)\A{_DURATION_PATTERN}\z"

# Longer durations could make window bounds overflow the timestamp range.
_MAX_DURATION_SECONDS = 90_000 * 365 * DAY


def to_seconds(duration: Duration) -> int:
    """Convert a string, ``timedelta`` or number of seconds to non-negative integer seconds."""
    if isinstance(duration, str):
        match = re.fullmatch(_DURATION_PATTERN, duration, re.IGNORECASE | re.ASCII)
        if match is None:
            raise ValueError(
                f"{duration!r} is not a duration such as '10 seconds' or '7 days'"
            )
        seconds = int(match[1]) * _SECONDS_PER_UNIT[match[2].lower()]
    elif isinstance(duration, timedelta):
        seconds = duration.total_seconds()
    else:
        seconds = duration
    if not 0 <= seconds <= _MAX_DURATION_SECONDS or seconds % 1:
        raise ValueError(
            f"{duration!r} is not a whole number of seconds from 0 to {_MAX_DURATION_SECONDS}"
        )
    return int(seconds)


def interval_text(duration: Duration) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_seconds(duration)} seconds"


def is_duration(text: Column) -> Column:
    """Check whether a string matches the duration format, ignoring the maximum duration."""
    return text.rlike(_FULL_MATCH_PATTERN).eqNullSafe(True)


def duration_seconds(text: Column) -> Column:
    """Parse a column of duration strings to seconds; null where :func:`to_seconds` would raise."""
    unit_map = create_map(
        *(lit(part) for entry in _SECONDS_PER_UNIT.items() for part in entry)
    )
    amount = regexp_extract(text, _FULL_MATCH_PATTERN, 1).try_cast("bigint")
    unit_seconds = try_element_at(
        unit_map, lower(regexp_extract(text, _FULL_MATCH_PATTERN, 2))
    )
    seconds = try_multiply(amount, unit_seconds)
    return when(seconds <= _MAX_DURATION_SECONDS, seconds)
