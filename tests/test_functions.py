"""Tests for duration parsing, timestamp functions and window specifications."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from tests.awkward import UNIX_EPOCH_OFFSET, INVALID_TIMESTAMPS
from tests.builders import make_messages_df, make_observations_df, payloads, rows
from trendlens.functions.durations import DAY, duration_seconds, to_seconds
from trendlens.functions.times import (
    parse_time,
    shift_time,
    utc_date,
    utc_hour_of_day,
    utc_month,
    utc_week,
)
from trendlens.functions.windows import Windows

VALID_DURATIONS = {
    "10 seconds": 10,
    " 6 HOURS": 21_600,
    "180  Minutes ": 10_800,
    "0 week": 0,
}
INVALID_DURATIONS = [
    "60",
    "1 month",
    "-5 minutes",
    "1.5 hours",
    "1day",
    "1 day\n",
    "9" * 30 + " days",
]


def test_duration_parsing_matches_in_python_and_spark(spark):
    assert {text: to_seconds(text) for text in VALID_DURATIONS} == VALID_DURATIONS
    durations_df = payloads(spark, [*VALID_DURATIONS, *INVALID_DURATIONS, None])
    parsed = dict(
        rows(
            durations_df.select("body", duration_seconds(col("body")).alias("seconds"))
        )
    )
    assert parsed == VALID_DURATIONS | dict.fromkeys([*INVALID_DURATIONS, None])


@pytest.mark.parametrize(
    "duration", [*INVALID_DURATIONS, -1, timedelta(milliseconds=500)]
)
def test_rejects_invalid_durations(duration):
    with pytest.raises(ValueError):
        to_seconds(duration)


@pytest.mark.parametrize("length, slide", [(10, 60), (60, 0), (0, 0)])
def test_slide_must_be_positive_and_at_most_window_length(length, slide):
    with pytest.raises(ValueError, match="slide"):
        Windows.of(length, slide)


@pytest.mark.parametrize("offset", [0, 15])
def test_offset_must_be_positive_multiple_of_slide(offset):
    with pytest.raises(ValueError, match="offset"):
        Windows.of(60, 10).offset(offset)


def test_iso_timestamps_without_offset_default_to_utc(spark):
    expected = {
        "2024-01-01 00:00:05": 5,
        "2024-01-01T00:00:05Z": 5,
        "2024-01-01 00:00:05.1234569": 5.123456,
        "2024-01-01T02:00:05+02:00": 5,
        "2023-12-31 20:30:05-0330": 5,
    } | dict.fromkeys(INVALID_TIMESTAMPS)
    messages_df = make_messages_df(spark, [(text, None) for text in expected])
    assert (
        dict(rows(messages_df.select("time_text", parse_time(col("time_text")))))
        == expected
    )


def test_strict_parsing_rejects_invalid_timestamps_but_allows_null(spark):
    parsed_col = parse_time(col("time_text"), strict=True).alias("time")
    assert rows(
        make_messages_df(spark, [(None, None), (7, None)]).select(parsed_col)
    ) == [(None,), (7,)]
    with pytest.raises(SparkRuntimeException, match="no fix"):
        make_messages_df(spark, [("no fix", None)]).select(parsed_col).collect()


def test_calendar_functions_use_utc_before_and_after_epoch(spark):
    observations_df = make_observations_df(
        spark, [(UNIX_EPOCH_OFFSET - 0.5, 1, "A", 1), (0, 2, "A", 1)]
    )
    calendar_cols = [
        func("event_time") for func in (utc_date, utc_week, utc_month, utc_hour_of_day)
    ]
    assert rows(observations_df.select(*calendar_cols)) == [
        (date(1969, 12, 31), date(1969, 12, 29), date(1969, 12, 1), 23),
        (date(2024, 1, 1), date(2024, 1, 1), date(2024, 1, 1), 0),
    ]


def test_one_day_shift_is_86400_seconds_across_dst_change(spark):
    before_dst_df = make_observations_df(spark, [(69 * DAY, 1, "A", 1)])
    assert rows(before_dst_df.select(shift_time("event_time", DAY))) == [(70 * DAY,)]
