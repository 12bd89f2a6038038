"""Sliding window aggregations over streams.

Each window is emitted once, when the watermark (the latest event time minus a delay) passes its
end. A late row still counts toward any of its windows that remain open. All state is held in
windowed aggregations, so rows are partially aggregated before the shuffle and the watermark evicts
old state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    posexplode,
    unix_seconds,
    when,
    window_time,
)

from trendlens.functions.durations import Duration, to_seconds
from trendlens.functions.times import shift_time
from trendlens.functions.windows import DEFAULT_DELAY, MINUTE_WINDOWS, Windows
from trendlens.operators.averages import to_average_table, change_columns
from trendlens.operators.cleaning import drop_null_rows
from trendlens.operators.totals import AGE, Measure, mean
from trendlens.streaming.clock import (
    STREAM_TIME_COLUMN,
    from_stream_time,
    sliding_window,
    with_stream_watermark,
)


def aggregate_closed_windows(
    df: DataFrame,
    windows: Windows,
    delay: Duration,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    time_col: str = "event_time",
    with_bounds: bool = True,
) -> DataFrame:
    """Aggregate a stream by ``keys`` and ``window``, adding the window ``start`` in epoch seconds.

    If ``with_bounds`` is false, ``window`` holds only the window's last timestamp. The window
    closes at the same watermark, with smaller shuffle rows and state.
    """
    df = with_stream_watermark(df, time_col, delay)
    window = sliding_window(STREAM_TIME_COLUMN, windows)
    if with_bounds:
        grouped = df.groupBy(window, *keys)
        start = unix_seconds(from_stream_time("window.start"))
    else:
        windowed_df = df.withColumn("window", window).withColumn(
            "window", window_time("window")
        )
        grouped = windowed_df.groupBy("window", *keys)
        start = unix_seconds(from_stream_time("window")) + 1 - windows.length
    return grouped.agg(*aggregates).withColumn("start", start)


def closed_averages(
    df: DataFrame,
    windows: Windows = MINUTE_WINDOWS,
    delay: Duration = DEFAULT_DELAY,
    measure: Measure = AGE,
) -> DataFrame:
    """Compute streaming moving averages with the same columns as the batch version."""
    totals = aggregate_closed_windows(
        df, windows, delay, [measure.key], measure.totals(), measure.time
    )
    return to_average_table(totals, windows, measure)


def closed_changes(
    df: DataFrame,
    windows: Windows = MINUTE_WINDOWS,
    delay: Duration = DEFAULT_DELAY,
    measure: Measure = AGE,
    offset: Duration | None = None,
) -> DataFrame:
    """Compute window-over-window changes, emitting all of a window's changes in the same batch.

    Rows with a null key produce no change but still advance the watermark. They are removed by
    counting the key, because a plain filter on it would be pushed down below the watermark.
    """
    offset_seconds = windows.offset(offset)
    if offset_seconds == windows.slide:
        pairs = _pair_adjacent_windows(df, windows, delay, measure).filter(
            col("sides") == 2
        )
    else:
        pairs = _pair_offset_windows(df, windows, delay, measure, offset_seconds)
    return pairs.select(
        *change_columns(
            windows, measure, offset_seconds, col("current"), col("previous")
        )
    )


def closed_averages_with_changes(
    df: DataFrame,
    windows: Windows = MINUTE_WINDOWS,
    delay: Duration = DEFAULT_DELAY,
    measure: Measure = AGE,
) -> DataFrame:
    """Emit a change row per window and non-null key, marked ``paired`` if it has a previous window."""
    is_paired = col("sides") == 2
    is_current_window = col("start") + windows.length == unix_seconds(
        from_stream_time("window.end")
    )
    averages = col("current"), when(is_paired, col("previous"))
    return (
        _pair_adjacent_windows(df, windows, delay, measure)
        .filter((col("sides") > 0) & is_current_window)
        .select(
            *change_columns(windows, measure, windows.slide, *averages),
            is_paired.alias("paired"),
        )
    )


def _pair_adjacent_windows(
    df: DataFrame, windows: Windows, delay: Duration, measure: Measure
) -> DataFrame:
    """Pair consecutive averages using a two-slide window, keeping each in state one extra slide."""
    totals = aggregate_closed_windows(
        df, windows, delay, [measure.key], measure.totals(), measure.time
    )
    pair_spec = Windows(2 * windows.slide, windows.slide)
    pair_window = sliding_window(
        "window", pair_spec, shift=windows.length % windows.slide
    )
    return totals.groupBy(pair_window, measure.key).agg(
        F.count(measure.key).alias("sides"),
        F.max("start").alias("start"),
        min_by(mean(), "start").alias("previous"),
        max_by(mean(), "start").alias("current"),
    )


def _pair_offset_windows(
    df: DataFrame, windows: Windows, delay: Duration, measure: Measure, offset: int
) -> DataFrame:
    """Aggregate each row at its event time, and again ``offset`` later as that window's baseline.

    The watermark delay is extended by ``offset`` to compensate for the shifted copies. A row that
    is too late for its own windows can therefore still count toward the baseline of later ones.

    Each window is shuffled once per side (current and baseline), so its row is kept narrow: each
    side has only a sum and a count. The count is null unless that side has a row with a non-null
    key.
    """
    timestamps = array(measure.time, shift_time(measure.time, offset))
    exploded_df = df.select("*", posexplode(timestamps).alias("_copy", "_time"))
    value = col(measure.value)
    count = (
        coalesce(measure.count, lit(0))
        if measure.count
        else value.isNotNull().cast("int")
    )

    def build_aggregates(copy_index: int, prefix: str) -> list[Column]:
        condition = (col("_copy") == copy_index) & col(measure.key).isNotNull()
        return [
            F.sum(when(condition, value)).alias(f"{prefix}sum"),
            F.sum(when(condition, count)).alias(f"{prefix}count"),
        ]

    totals = [*build_aggregates(0, ""), *build_aggregates(1, "prev_")]
    watermark_delay = to_seconds(delay) + offset
    pairs = aggregate_closed_windows(
        exploded_df,
        windows,
        watermark_delay,
        [measure.key],
        totals,
        "_time",
        with_bounds=False,
    )
    return drop_null_rows(pairs, "count", "prev_count").withColumns(
        {"current": mean(), "previous": mean("prev_")}
    )
