"""Trend and outlier analysis of a change table with one row per nationality and window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnan,
    least,
    lit,
    max_by,
    min_by,
    stddev_samp,
    struct,
    try_divide,
    unix_micros,
)

from trendlens.functions.durations import Duration, to_seconds
from trendlens.functions.ratios import is_finite, percentage_change
from trendlens.functions.times import floor_to
from trendlens.functions.windows import MINUTE_WINDOWS
from trendlens.operators.ordered import (
    aggregate_consecutive_runs,
    with_bounded_window_columns,
    with_row_number,
)

# Chunk size in lookback lengths, so about 1% of a task's rows overlap the previous chunk.
_HISTORIES_PER_CHUNK = 100


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest row for each nationality and its lag behind the latest row overall."""
    max_start_time = changes.select(F.max("start_time")).scalar()
    lag_micros = unix_micros(max_start_time) - unix_micros("latest.start_time")
    row_struct = struct("start_time", "end_time", "avg_age", "percentage_increase")
    return (
        changes.groupBy("nationality")
        .agg(
            max_by(row_struct, "start_time").alias("latest"),
            count("*").alias("windows"),
        )
        .select(
            "nationality",
            "latest.*",
            (floor_to(lag_micros, 1_000_000) / 1_000_000)
            .cast("bigint")
            .alias("seconds_behind"),
            "windows",
        )
    )


def find_rising_streaks(
    changes: DataFrame, slide: Duration = MINUTE_WINDOWS.slide, min_windows: int = 2
) -> DataFrame:
    """Find runs of at least ``min_windows`` consecutive windows with an increasing average."""
    runs = aggregate_consecutive_runs(
        changes.filter(
            (col("percentage_increase") > 0) & ~isnan("percentage_increase")
        ),
        ["nationality"],
        "start_time",
        to_seconds(slide),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
        count("*").alias("windows"),
        min_by("prev_avg_age", "start_time").alias("from_avg_age"),
        max_by("avg_age", "start_time").alias("to_avg_age"),
    )
    return runs.filter(col("windows") >= min_windows).withColumn(
        "total_increase", percentage_change(col("to_avg_age"), col("from_avg_age"))
    )


def find_outliers(
    changes: DataFrame,
    history: int = 100,
    least_history: int = 20,
    threshold: float = 3.0,
) -> DataFrame:
    """Return the changes whose absolute rolling z-score exceeds ``threshold``.

    Each change is scored against the previous ``history`` finite changes for its nationality. It
    is skipped unless there are at least ``least_history`` of them and their variance is nonzero.
    """
    pct_change = col("percentage_increase")

    def build_score_columns(window_spec: WindowSpec) -> dict[str, Column]:
        lookback_window = window_spec.rowsBetween(-history, -1)
        deviation = pct_change - avg(pct_change).over(lookback_window)
        return {
            "history": least(col("number") - 1, lit(history)).cast("int"),
            "z_score": try_divide(
                deviation, stddev_samp(pct_change).over(lookback_window)
            ),
        }

    finite_changes = changes.filter(is_finite(pct_change)).select(
        "nationality", "start_time", pct_change
    )
    numbered_changes = with_row_number(
        finite_changes, "number", ["nationality"], "start_time"
    )
    scored_changes = with_bounded_window_columns(
        numbered_changes,
        build_score_columns,
        ["nationality"],
        "number",
        -history,
        history * _HISTORIES_PER_CHUNK,
    )
    is_outlier = (F.abs("z_score") > threshold) & ~isnan("z_score")
    return scored_changes.filter((col("history") >= least_history) & is_outlier).drop(
        "number"
    )
