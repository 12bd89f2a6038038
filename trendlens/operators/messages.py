"""Transformations for group messages, which hold a ``time_text`` and a ``participants`` array."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, explode, lit, posexplode, size

from trendlens.functions.members import (
    list_size,
    list_sum,
    member_values,
    plausible_ages,
)
from trendlens.functions.times import parse_time, utc_date
from trendlens.operators.totals import Measure

# Measure for aggregating the output of group_memberships.
GROUP_AGE = Measure(value="age", count="ages", null_key=False)


def with_event_time(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Replace ``time_text`` with ``event_time``; invalid values become null, or fail if ``strict``."""
    return messages.withColumn("event_time", parse_time(col("time_text"), strict)).drop(
        "time_text"
    )


def flatten(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Explode messages into one observation per participant, with its array ``position``."""
    passthrough_columns = [
        name for name in messages.columns if name not in ("time_text", "participants")
    ]
    return (
        with_event_time(messages, strict)
        .select(
            *passthrough_columns,
            "event_time",
            posexplode("participants").alias("position", "member"),
        )
        .select(*passthrough_columns, "position", "event_time", "member.*")
    )


def group_memberships(messages: DataFrame) -> DataFrame:
    """Explode each message into one row per distinct nationality, with the group's age totals.

    ``age`` is the sum of all members' ages and ``ages`` is their count, so averaging these rows
    with :data:`GROUP_AGE` gives the mean age of the groups that contain a nationality. Members with
    a null nationality produce a row that gets no average but still advances a stream's watermark.
    """
    ages = member_values("age")
    return (
        with_event_time(messages)
        .select("*", size(ages).alias("ages"), list_sum(ages).alias("age"))
        .withColumn("nationality", explode(array_distinct("participants.nationality")))
        .drop("participants")
    )


def summarize_daily_quality(messages: DataFrame) -> DataFrame:
    """Count, per UTC arrival day, the data quality issues that exclude rows or bias the averages."""
    member_count = list_size(col("participants"))
    device_ids = member_values("device_id")
    ages = member_values("age")
    metrics = {
        "messages": lit(1),
        "bad_time": parse_time(col("time_text")).isNull(),
        "no_members": member_count == 0,
        "repeated_device": size(array_distinct(device_ids)) < size(device_ids),
        "members": member_count,
        "no_device": member_count - size(device_ids),
        "no_nationality": member_count - size(member_values("nationality")),
        "no_age": member_count - size(ages),
        "odd_age": size(ages) - size(plausible_ages()),
    }
    return messages.groupBy(utc_date("received_at").alias("day")).agg(
        *(F.sum(metric.cast("int")).alias(name) for name, metric in metrics.items())
    )
