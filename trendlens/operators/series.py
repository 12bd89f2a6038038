"""Time series analysis of average age by nationality: gap detection, smoothing and trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    floor,
    lag,
    lit,
    max_by,
    pmod,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    timestamp_seconds,
    unix_date,
    unix_micros,
    when,
)

from trendlens.functions.durations import DAY, HOUR, Duration, to_seconds
from trendlens.functions.members import is_plausible_age
from trendlens.functions.ratios import percentage_change
from trendlens.functions.times import floor_to, utc_week
from trendlens.functions.windows import MINUTE_WINDOWS, Windows
from trendlens.operators.cleaning import drop_null_rows
from trendlens.operators.ordered import with_preceding_max
from trendlens.operators.totals import mean, aggregate_measure_by_pane

# Relative to the midpoint of a chunk this long, growth factors stay between 2^-720 and 2^720 and
# fit in a double, while the weight of anything older than a whole chunk underflows to zero.
_HALF_LIVES_PER_CHUNK = 1440


def gaps(observations: DataFrame, windows: Windows = MINUTE_WINDOWS) -> DataFrame:
    """Find runs of empty windows per nationality, with the change in average age across each gap.

    The window before a gap contains only the last pane before it, and the window after a gap only
    the first pane after it, so the windows themselves are never materialized.
    """
    if windows.length % windows.slide:
        raise ValueError("Finding gaps needs a window that is a multiple of its slide")
    panes_df = aggregate_measure_by_pane(
        drop_null_rows(observations, "nationality"), windows.slide
    ).select(
        "nationality",
        timestamp_seconds("pane").alias("time"),
        struct("pane", mean().alias("age")).alias("after"),
    )
    pane_pairs_df = with_preceding_max(
        panes_df, "before", col("after"), ["nationality"], "time", DAY
    )
    prev_start = col("before.pane")
    start = windows.first_start(col("after.pane"))
    return pane_pairs_df.filter(start - prev_start > windows.slide).select(
        "nationality",
        timestamp_seconds(prev_start).alias("prev_start_time"),
        timestamp_seconds(start).alias("start_time"),
        ((start - prev_start) / windows.slide - 1)
        .cast("bigint")
        .alias("empty_windows"),
        col("before.age").alias("prev_avg_age"),
        col("after.age").alias("avg_age"),
        percentage_change(col("after.age"), col("before.age")).alias(
            "percentage_increase"
        ),
    )


def smooth(
    observations: DataFrame,
    slot: Duration = "10 seconds",
    half_life: Duration = "1 minute",
    restart_after: Duration = "10 minutes",
) -> DataFrame:
    """Exponentially smooth each nationality's slot averages, resetting after a long gap.

    The recurrence is linear, so within a time chunk it is a cumulative sum of exponentially scaled
    terms. State from the previous chunk is applied as one correction that decays at the same rate.
    """
    half_life, restart_after = to_seconds(half_life), to_seconds(restart_after)
    chunk_seconds = half_life * _HALF_LIVES_PER_CHUNK
    pane, age = col("pane"), col("avg_age")

    def compute_decay(seconds: Column) -> Column:
        return F.pow(lit(0.5), seconds / half_life)

    chunk_window = Window.partitionBy("nationality", "chunk").orderBy(pane)
    session_window = Window.partitionBy("nationality", "chunk", "spell").orderBy(pane)
    gap_seconds = col("silence")
    weight = when(
        gap_seconds <= restart_after, 1 - compute_decay(gap_seconds)
    ).otherwise(1.0)
    growth_factor = compute_decay(col("chunk") + chunk_seconds // 2 - pane)
    # A nullable join key would add a null filter to one branch, preventing a shared scan.
    chunk_start = coalesce(floor_to(pane, chunk_seconds), lit(0))
    chunk_levels_df = (
        aggregate_measure_by_pane(
            drop_null_rows(observations, "nationality", "age"), to_seconds(slot)
        )
        .select(
            "nationality", pane, mean().alias("avg_age"), chunk_start.alias("chunk")
        )
        .withColumn("silence", pane - lag(pane).over(chunk_window))
        .withColumn("spell", count_if(gap_seconds > restart_after).over(chunk_window))
        .withColumns(
            {
                "level": F.sum(weight * age * growth_factor).over(session_window)
                / growth_factor,
                "first_pane": first(pane).over(session_window),
                "first_age": first(age).over(session_window),
            }
        )
    )
    carry_df = (
        chunk_levels_df.groupBy("nationality", "chunk")
        .agg(F.max(pane).alias("last_pane"), max_by("level", pane).alias("last_level"))
        .withColumn("chunk", col("chunk") + chunk_seconds)
    )
    correction = when(
        col("first_pane") - col("last_pane") <= restart_after,
        (col("last_level") - col("first_age")) * compute_decay(pane - col("last_pane")),
    )
    level = when(pane == col("first_pane"), age).otherwise(col("level"))
    return chunk_levels_df.join(carry_df, ["nationality", "chunk"], "left").select(
        "nationality",
        timestamp_seconds(pane).alias("slot_start"),
        age,
        (level + correction.otherwise(0.0)).alias("smoothed_age"),
    )


def compare_to_hourly_baseline(
    observations: DataFrame, lookback_days: int = 7
) -> DataFrame:
    """Compare each hour's mean age with that of the same hour over the previous ``lookback_days``."""
    baseline_window = (
        Window.partitionBy("nationality", pmod("pane", lit(DAY)))
        .orderBy("pane")
        .rangeBetween(-lookback_days * DAY, -DAY)
    )
    baseline_avg = F.sum("sum").over(baseline_window) / F.sum("count").over(
        baseline_window
    )
    return (
        aggregate_measure_by_pane(
            drop_null_rows(observations, "nationality", "age"), HOUR
        )
        .select(
            "nationality",
            timestamp_seconds("pane").alias("hour_start"),
            mean().alias("avg_age"),
            count("*").over(baseline_window).cast("int").alias("baseline_days"),
            baseline_avg.alias("usual_avg_age"),
        )
        .withColumn(
            "percentage_increase",
            percentage_change(col("avg_age"), col("usual_avg_age")),
        )
    )


def fit_weekly_trend(observations: DataFrame) -> DataFrame:
    """Fit a least-squares regression of plausible ages on time, per nationality and UTC week.

    A week needs observations on at least two dates. The slope is in years of age per day.
    """
    age, days = col("age"), col("days")
    week_start_micros = unix_date("week_start").cast("bigint") * DAY * 1_000_000
    has_variance = F.min(age) < F.max(age)
    return (
        drop_null_rows(observations, "event_time", "nationality")
        .filter(is_plausible_age(age))
        .withColumn("week_start", utc_week("event_time"))
        .withColumn(
            "days", (unix_micros("event_time") - week_start_micros) / (DAY * 1_000_000)
        )
        .groupBy("nationality", "week_start")
        .agg(
            count("*").alias("observations"),
            when(has_variance, regr_slope(age, days)).otherwise(0.0).alias("slope"),
            regr_intercept(age, days).alias("intercept"),
            when(has_variance, regr_r2(age, days)).alias("r_squared"),
            (floor(F.min(days)) < floor(F.max(days))).alias("two_dates"),
        )
        .filter("two_dates")
        .drop("two_dates")
    )
