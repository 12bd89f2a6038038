"""Device counts, sessionization and last-seen tracking over a stream of observations."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    session_window,
    struct,
    unix_seconds,
)

from trendlens.functions.durations import Duration, interval_text
from trendlens.functions.windows import DEFAULT_DELAY, HOUR_WINDOWS, Windows
from trendlens.operators.cleaning import drop_null_rows
from trendlens.operators.devices import device_sketch
from trendlens.sources.layered import LayeredTable
from trendlens.streaming.clock import (
    STREAM_TIME_COLUMN,
    from_stream_time,
    sliding_window,
    with_stream_watermark,
)
from trendlens.streaming.sinks import (
    STATE_ON_DISK,
    StreamJob,
    to_foreach_batch,
    to_parquet,
)
from trendlens.streaming.windows import aggregate_closed_windows

VISITS_SCHEMA = (
    "device_id bigint, first_seen timestamp, last_seen timestamp, observations bigint"
)
DEVICES_SCHEMA = f"{VISITS_SCHEMA}, nationality string, age int, received_at timestamp"

# Merge sessions before the shuffle to avoid skew from high-volume devices.
_LOCAL_SESSION_MERGE_OPTIONS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def estimate_device_counts(
    observations: DataFrame,
    windows: Windows = HOUR_WINDOWS,
    delay: Duration = DEFAULT_DELAY,
) -> DataFrame:
    """Count observations and estimate distinct devices for each closed window.

    Each row updates only its pane's fixed-size HyperLogLog sketch, and windows merge the closed
    panes. A row that arrives more than ``delay`` after its pane ends is therefore excluded from
    all windows.
    """
    panes = aggregate_closed_windows(
        observations,
        Windows.of(windows.pane),
        delay,
        [],
        [count("*").alias("observations"), device_sketch().alias("sketch")],
    )
    start = unix_seconds(from_stream_time("window.start"))
    return (
        panes.groupBy(sliding_window("window", windows))
        .agg(
            F.sum("observations").alias("observations"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("devices"),
        )
        .select(*windows.bounds(start), "observations", "devices")
    )


def append_visits(
    observations: DataFrame,
    path: str,
    checkpoint: str,
    gap: Duration = "10 minutes",
    delay: Duration = DEFAULT_DELAY,
) -> StreamJob:
    """Append completed visits: per-device sessions with no inactivity longer than ``gap``.

    A visit is complete once the latest event time, truncated to milliseconds, is ``gap`` plus
    ``delay`` past its last observation. State for open visits is stored on disk.
    """
    visits = (
        with_stream_watermark(
            drop_null_rows(observations, "event_time", "device_id"), "event_time", delay
        )
        .groupBy("device_id", session_window(STREAM_TIME_COLUMN, interval_text(gap)))
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            count("*").alias("observations"),
        )
        .drop("session_window")
    )
    return replace(
        to_parquet(visits, path, checkpoint),
        options=_LOCAL_SESSION_MERGE_OPTIONS | STATE_ON_DISK,
    )


def open_device_table(spark: SparkSession, path: str) -> LayeredTable:
    """Open a merge-on-read table with one row per device."""
    return LayeredTable(spark, path, DEVICES_SCHEMA, _combine)


def upsert_last_seen(
    observations: DataFrame, table: LayeredTable, checkpoint: str
) -> StreamJob:
    """Upsert each device's first and latest observation, including arbitrarily late data."""
    summaries = drop_null_rows(observations, "event_time", "device_id").withColumns(
        {
            "first_seen": col("event_time"),
            "last_seen": col("event_time"),
            "observations": lit(1),
        }
    )
    return to_foreach_batch(summaries, table.add, checkpoint)


def _combine(summaries: DataFrame) -> DataFrame:
    """Merge summaries into one row per device, independent of input order."""
    latest = struct("last_seen", "received_at", "nationality", "age")
    return (
        summaries.groupBy("device_id")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.sum("observations").alias("observations"),
            F.max(latest).alias("latest"),
        )
        .select("device_id", "first_seen", "observations", "latest.*")
    )
