"""Device-level analyses, based on distinct devices rather than raw observation counts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    unix_date,
    unix_micros,
    when,
)

from trendlens.functions.durations import DAY, HOUR, MINUTE, Duration
from trendlens.functions.times import bucket_seconds, utc_date
from trendlens.functions.windows import (
    HOUR_WINDOWS,
    MINUTE_WINDOWS,
    WEEK_WINDOWS,
    Windows,
)
from trendlens.operators.averages import change_columns
from trendlens.operators.cleaning import drop_null_rows
from trendlens.operators.ordered import with_bounded_window_columns
from trendlens.operators.totals import (
    AGE,
    group_by_window,
    mean,
    compute_paired_totals,
    compute_pane_totals,
)
from trendlens.sources.scratch import materialize

# A HyperLogLog sketch of 2^14 registers takes at most 16 KiB and has a standard error of 0.8%.
_SKETCH_BITS = 14

# Per-device chunk size in window lengths, so about 1% of a task's panes overlap the next chunk.
_WINDOWS_PER_CHUNK = 100

# Cap the pane length so that microsecond offsets within a pane fit in 31 bits.
_MAX_PANE_SECONDS = 30 * MINUTE


def compute_device_average(
    observations: DataFrame, windows: Windows = MINUTE_WINDOWS
) -> DataFrame:
    """Average the latest age of each device per window, breaking ties by highest age."""
    return _compute_device_totals(
        drop_null_rows(observations, "device_id", "age"), windows
    ).select(
        "nationality",
        *windows.bounds(col("start")),
        "devices",
        (col("last_age_sum") / col("devices")).alias("avg_age"),
    )


def compute_changes_with_min_devices(
    observations: DataFrame, windows: Windows = HOUR_WINDOWS, min_devices: int = 5
) -> DataFrame:
    """Build the change table from windows where at least ``min_devices`` devices report an age."""
    eligible_totals = (
        _compute_device_totals(
            drop_null_rows(observations, "nationality", "age"), windows
        )
        .filter(col("devices") >= min_devices)
        .withColumnRenamed("start", "pane")
    )
    paired_totals = compute_paired_totals(
        eligible_totals, Windows.of(windows.slide), ["nationality"], windows.slide
    )
    return drop_null_rows(paired_totals, "prev_devices", "devices").select(
        *change_columns(windows, AGE, windows.slide, mean(), mean("prev_")),
        "prev_devices",
        "devices",
    )


def frequent(observations: DataFrame, share: float = 0.001) -> DataFrame:
    """Return exact counts for devices with at least ``share`` of the rows that have a device ID."""
    device_counts = (
        drop_null_rows(observations, "device_id")
        .groupBy("device_id")
        .agg(count("*").alias("observations"))
    )
    total_observations = device_counts.select(F.sum("observations")).scalar()
    return device_counts.filter(col("observations") / total_observations >= share)


def device_sketch() -> Column:
    """Aggregate device IDs into a mergeable HyperLogLog sketch of bounded size."""
    return hll_sketch_agg("device_id", _SKETCH_BITS)


def build_daily_sketches(observations: DataFrame) -> DataFrame:
    """Compute the observation count and device sketch for each nationality and UTC day."""
    return (
        drop_null_rows(observations, "event_time", "device_id")
        .groupBy("nationality", utc_date("event_time").alias("day"))
        .agg(count("*").alias("observations"), device_sketch().alias("sketch"))
    )


def estimate_distinct_devices(
    sketches: DataFrame, windows: Windows = WEEK_WINDOWS
) -> DataFrame:
    """Estimate distinct devices per whole-day window from :func:`build_daily_sketches` output."""
    if windows.pane % DAY:
        raise ValueError("Daily sketches can only answer windows of whole days")
    panes = sketches.withColumn("pane", unix_date("day").cast("bigint") * DAY)
    return (
        group_by_window(panes, windows, ["nationality"])
        .agg(
            F.sum("observations").alias("observations"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("devices"),
        )
        .select("nationality", *windows.bounds(col("start")), "observations", "devices")
    )


def build_attribute_history(
    observations: DataFrame, chunk_duration: Duration = HOUR
) -> DataFrame:
    """Build a versioned (SCD Type 2) history of each device's nationality and age.

    Validity intervals are computed within chunks of ``chunk_duration`` to spread a high-volume
    device across tasks. One summary row per chunk is then used to assign version numbers and merge
    intervals that span chunk boundaries.
    """
    intervals = materialize(_find_intervals_within_chunks(observations, chunk_duration))
    device_window = Window.partitionBy("device_id").orderBy("chunk")
    continues_previous = col("first_state").eqNullSafe(
        lag("last_state").over(device_window)
    )
    chunk_offsets = (
        intervals.groupBy("device_id", "chunk")
        .agg(
            count("*").alias("pieces"),
            F.min("valid_from").alias("first_time"),
            min_by("state", "piece").alias("first_state"),
            max_by("state", "piece").alias("last_state"),
        )
        .withColumn("new_spells", col("pieces") - continues_previous.cast("int"))
        .select(
            "device_id",
            "chunk",
            (F.sum("new_spells").over(device_window) - col("pieces")).alias("offset"),
            lead("first_time").over(device_window).alias("next_chunk_time"),
        )
    )
    return (
        intervals.join(chunk_offsets, ["device_id", "chunk"], "left")
        .groupBy(
            "device_id",
            (col("offset") + col("piece")).alias("version"),
            "state.nationality",
            "state.age",
        )
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by(coalesce("valid_to", "next_chunk_time"), "chunk").alias("valid_to"),
            F.sum("sightings").alias("sightings"),
        )
    )


def _find_intervals_within_chunks(
    observations: DataFrame, chunk_duration: Duration
) -> DataFrame:
    chunk_window = Window.partitionBy("device_id", "chunk").orderBy("event_time")
    state_changed = ~col("state").eqNullSafe(lag("state").over(chunk_window))
    return (
        drop_null_rows(observations, "event_time", "device_id", "nationality", "age")
        .groupBy("device_id", "event_time")
        .agg(F.max(struct("nationality", "age")).alias("state"))
        .withColumn("chunk", bucket_seconds("event_time", chunk_duration))
        .withColumns(
            {
                "changed": state_changed,
                "next_time": lead("event_time").over(chunk_window),
            }
        )
        .withColumn("piece", count_if("changed").over(chunk_window))
        .groupBy("device_id", "chunk", "piece", "state")
        .agg(
            F.min("event_time").alias("valid_from"),
            max_by("next_time", "event_time").alias("valid_to"),
            count("*").alias("sightings"),
        )
    )


def _compute_device_totals(observations: DataFrame, windows: Windows) -> DataFrame:
    """Compute totals per nationality and window, including distinct ``devices`` and their ages.

    Each device is counted once per window, in the last pane of that window it appears in. The
    device's next pane determines which windows a pane is last in, so devices can be pre-aggregated
    before panes are exploded into windows.
    """
    keys = ["nationality", "device_id"]
    pane = col("pane")
    pane_seconds = math.gcd(windows.pane, _MAX_PANE_SECONDS)
    last_age = _latest_age(pane_seconds).alias("last_age")
    panes = compute_pane_totals(
        observations, pane_seconds, keys, [*AGE.totals(), last_age]
    )

    def build_next_pane_column(window_spec: WindowSpec) -> dict[str, Column]:
        return {"next_pane": least(lead(pane).over(window_spec), pane + windows.length)}

    chunk_seconds = windows.length * _WINDOWS_PER_CHUNK
    span_totals = (
        with_bounded_window_columns(
            panes, build_next_pane_column, keys, "pane", windows.length, chunk_seconds
        )
        .groupBy("nationality", pane, "next_pane")
        .agg(
            count("device_id").alias("devices"),
            F.sum("last_age").alias("last_age_sum"),
            F.sum("count").alias("count"),
            F.sum("sum").alias("sum"),
        )
    )
    is_last_pane = col("next_pane") >= col("start") + windows.length
    return (
        group_by_window(span_totals, windows, ["nationality"])
        .agg(
            F.sum(when(is_last_pane, col("devices"))).alias("devices"),
            F.sum(when(is_last_pane, col("last_age_sum"))).alias("last_age_sum"),
            F.sum("count").alias("count"),
            F.sum("sum").alias("sum"),
        )
        .drop("block")
    )


def _latest_age(pane_seconds: int) -> Column:
    """Return an aggregate for the latest age in a pane, breaking ties by highest age.

    Time and age are packed into one integer because ``max`` over a struct would force a sort-based
    aggregation.
    """
    offset_micros = pmod(unix_micros("event_time"), lit(pane_seconds * 1_000_000))
    max_packed = F.max(offset_micros * 2**32 + (col("age") + 2**31))
    return max_packed % 2**32 - 2**31
