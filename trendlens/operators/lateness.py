"""Measure arrival delays and the late data dropped by a watermark.

A row's ``frontier`` is the maximum event time received strictly before that row. When the row
arrives, a streaming query has closed every window ending at or before its watermark, which is the
frontier minus the watermark delay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    try_divide,
    unix_micros,
    unix_seconds,
    when,
)

from trendlens.functions.durations import DAY, HOUR, MINUTE, Duration, to_seconds
from trendlens.functions.times import floor_to, shift_time, time_bucket, utc_date
from trendlens.functions.windows import DEFAULT_DELAY, MINUTE_WINDOWS, Windows
from trendlens.operators.cleaning import drop_null_rows
from trendlens.operators.ordered import with_preceding_max
from trendlens.operators.totals import (
    AGE,
    TOTAL_COLUMNS,
    group_by_window,
    compute_pane_totals,
)

CANDIDATE_DELAYS = (0, 10, MINUTE, 5 * MINUTE, 30 * MINUTE, HOUR, DAY)

# Rows are sorted by arrival time within chunks of this many seconds.
_CHUNK_SECONDS = 10

# Accuracy for percentile_approx: the rank error is at most 1/accuracy of a day's rows.
_PERCENTILE_ACCURACY = 5_000


def is_late(delay: Duration = DEFAULT_DELAY) -> Column:
    """Return whether an observation was received more than ``delay`` after its event time."""
    return col("received_at") > shift_time("event_time", to_seconds(delay))


def delay_tradeoff(
    observations: DataFrame,
    delays: Sequence[Duration] = CANDIDATE_DELAYS,
    windows: Windows = MINUTE_WINDOWS,
) -> DataFrame:
    """Count the rows each candidate watermark delay would drop from some or all their windows."""
    first_start = windows.first_start(col("pane"))
    window_count = (windows.last_start(col("pane")) - first_start) / windows.slide + 1
    lateness_counts = (
        compute_arrival_totals(observations, windows, used=["rows"])
        .groupBy(
            (col("frontier") - first_start - windows.length).alias("overdue"),
            window_count.cast("bigint").alias("windows"),
        )
        .agg(F.sum("rows").alias("rows"))
    )

    def weighted_sum(value_per_row: Column) -> Column:
        return coalesce(F.sum(col("rows") * value_per_row.cast("bigint")), lit(0))

    def build_loss_metrics(delay_seconds: int) -> Column:
        closed_windows = floor((col("overdue") - delay_seconds) / windows.slide) + 1
        missed_windows = least(greatest(closed_windows, lit(0)), "windows")
        return struct(
            lit(delay_seconds).alias("delay_seconds"),
            weighted_sum(lit(1)).alias("observations"),
            weighted_sum(
                (missed_windows > 0) & (missed_windows < col("windows"))
            ).alias("partly_lost"),
            weighted_sum(missed_windows == col("windows")).alias("wholly_lost"),
            weighted_sum(missed_windows).alias("windows_missed"),
        )

    loss_metrics = array(*(build_loss_metrics(to_seconds(delay)) for delay in delays))
    return lateness_counts.agg(loss_metrics.alias("results")).select(inline("results"))


def watermark_bias(
    observations: DataFrame,
    delay: Duration = DEFAULT_DELAY,
    windows: Windows = MINUTE_WINDOWS,
) -> DataFrame:
    """Compare the full and streaming averages of windows that drop late rows under ``delay``."""
    pane = col("pane")
    last_closed_start = windows.last_start(
        col("frontier") - to_seconds(delay) - windows.length
    )
    last_missed_start = when(
        last_closed_start >= windows.first_start(pane), least(last_closed_start, pane)
    )
    is_dropped = coalesce(col("start") <= col("lost_up_to"), lit(False))

    def sum_retained(column_name: str) -> Column:
        return F.sum(when(~is_dropped, col(column_name)))

    panes = (
        compute_arrival_totals(observations, windows, ["nationality"])
        .groupBy("nationality", pane, last_missed_start.alias("lost_up_to"))
        .agg(*(F.sum(name).alias(name) for name in TOTAL_COLUMNS))
    )
    aggregates = {
        "observations": F.sum("rows"),
        "lost": F.sum(when(is_dropped, col("rows"))),
        "full_avg_age": try_divide(F.sum("sum"), F.sum("count")),
        "live_avg_age": try_divide(sum_retained("sum"), sum_retained("count")),
    }
    return (
        group_by_window(panes, windows, ["nationality"])
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .filter(col("lost") > 0)
        .select("nationality", *windows.bounds(col("start")), *aggregates)
    )


def summarize_daily_delays(observations: DataFrame) -> DataFrame:
    """Summarize arrival delays in milliseconds for each UTC day; percentiles are approximate."""
    delay_micros = unix_micros("received_at") - unix_micros("event_time")
    delay = col("delay")
    percentiles = (50, 95, 99)
    estimates = percentile_approx(
        delay, [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        drop_null_rows(observations, "event_time")
        .withColumn(
            "delay", call_function("div", floor_to(delay_micros, 1000), lit(1000))
        )
        .groupBy(utc_date("received_at").alias("day"))
        .agg(
            count("*").alias("observations"),
            count_if(delay > 5 * MINUTE * 1000).alias("over_five_minutes"),
            *(
                estimates[index].alias(f"p{percentile}_ms")
                for index, percentile in enumerate(percentiles)
            ),
            F.max(delay).alias("max_ms"),
        )
    )


def find_faulty_clocks(
    observations: DataFrame, max_delay: Duration = "30 days"
) -> DataFrame:
    """Find devices whose observations have implausible event times.

    An event time ``ahead`` of its arrival time advances the watermark and closes windows early for
    all keys. An event time more than ``max_delay`` before arrival is counted as a clock ``reset``.
    """
    seconds_ahead = (unix_micros("event_time") - unix_micros("received_at")) / 1_000_000
    return (
        drop_null_rows(observations, "event_time", "device_id")
        .filter((seconds_ahead > 0) | is_late(max_delay))
        .groupBy("device_id")
        .agg(
            count_if(seconds_ahead > 0).alias("ahead"),
            count_if(seconds_ahead < 0).alias("reset"),
            F.max(when(seconds_ahead > 0, seconds_ahead)).alias("most_seconds_ahead"),
            F.max("received_at").alias("last_received"),
        )
    )


def compute_arrival_totals(
    observations: DataFrame,
    windows: Windows,
    keys: Sequence[str] = (),
    used: Sequence[str] = TOTAL_COLUMNS,
) -> DataFrame:
    """Return the pane totals for each arrival timestamp, with its frontier in epoch seconds.

    The frontier combines earlier rows in the same short chunk with a running maximum over all
    preceding chunks, so a high-volume hour is spread across tasks. ``used`` lists the total columns
    that the caller needs.
    """
    aggregates = [*AGE.totals(), unix_seconds(F.max("event_time")).alias("latest")]
    totals = compute_pane_totals(
        observations, windows.pane, ["received_at", *keys], aggregates
    )
    totals = totals.withColumn("chunk", time_bucket("received_at", _CHUNK_SECONDS))
    # Reference the same total columns as the caller so both branches share one scan and shuffle.
    chunk_maxima = totals.groupBy("chunk").agg(
        F.max(struct("latest", *used)).alias("newest")
    )
    preceding_maxima = with_preceding_max(
        chunk_maxima, "carry", col("newest.latest"), [], "chunk", HOUR
    )
    chunk_window = Window.partitionBy("chunk").orderBy(unix_micros("received_at"))
    preceding_max_in_chunk = F.max("latest").over(
        chunk_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    joined_totals = totals.join(preceding_maxima.drop("newest"), "chunk", "left")
    return joined_totals.withColumn(
        "frontier", greatest("carry", preceding_max_in_chunk)
    )
