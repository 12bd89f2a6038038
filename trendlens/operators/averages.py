"""Moving averages and their window-over-window changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    timestamp_seconds,
    try_divide,
    when,
)

from trendlens.functions.durations import DAY, HOUR, MINUTE, Duration
from trendlens.functions.ratios import percentage_change
from trendlens.functions.times import floor_to
from trendlens.functions.windows import MINUTE_WINDOWS, WindowGrid, Windows
from trendlens.operators.cleaning import drop_null_rows
from trendlens.operators.totals import (
    AGE,
    Measure,
    mean,
    aggregate_measure_by_pane,
    compute_paired_totals,
    compute_window_totals,
)

GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}


def moving_average(
    df: DataFrame, windows: Windows = MINUTE_WINDOWS, measure: Measure = AGE
) -> DataFrame:
    """Average a measure for each key and non-empty window.

    ``observations`` counts the window's rows and ``values`` the non-null values in the mean.
    """
    totals = compute_window_totals(
        aggregate_measure_by_pane(df, windows.pane, measure), windows, [measure.key]
    )
    return to_average_table(totals, windows, measure)


def window_changes(
    df: DataFrame,
    windows: Windows = MINUTE_WINDOWS,
    measure: Measure = AGE,
    offset: Duration | None = None,
) -> DataFrame:
    """Compare each window's average with the one ``offset`` earlier (one slide by default).

    A non-null key has a row only where it was observed in both windows; gaps are not filled.
    """
    offset_seconds = windows.offset(offset)
    panes = aggregate_measure_by_pane(
        drop_null_rows(df, measure.key), windows.pane, measure
    )
    paired_totals = compute_paired_totals(panes, windows, [measure.key], offset_seconds)
    return to_change_table(paired_totals, windows, measure, offset_seconds)


def roll_up_ages(observations: DataFrame) -> DataFrame:
    """Aggregate ages by minute, hour and day, per nationality and ``overall``.

    All six levels are rolled up from the totals per minute and nationality.
    """
    levels = [
        struct(
            lit(grain).alias("grain"),
            timestamp_seconds(floor_to(col("pane"), grain_seconds)).alias(
                "bucket_start"
            ),
            lit(is_overall).alias("overall"),
        )
        for grain, grain_seconds in GRAINS.items()
        for is_overall in (False, True)
    ]
    nationality = when(~col("overall"), col("nationality"))
    return (
        aggregate_measure_by_pane(observations, MINUTE)
        .select("*", inline(array(*levels)))
        .groupBy("grain", "bucket_start", "overall", nationality.alias("nationality"))
        .agg(
            F.sum("rows").alias("observations"),
            F.sum("count").alias("ages"),
            coalesce(F.sum("sum"), lit(0)).alias("age_sum"),
        )
        .withColumn("avg_age", try_divide("age_sum", "ages"))
    )


def to_average_table(
    totals: DataFrame, windows: Windows, measure: Measure
) -> DataFrame:
    """Convert window totals to a moving average table."""
    return totals.filter(col("rows") > 0).select(
        measure.key,
        *windows.bounds(col("start")),
        col("rows").alias("observations"),
        col("count").alias("values"),
        mean().alias(measure.average),
    )


def to_change_table(
    paired_totals: DataFrame,
    windows: WindowGrid,
    measure: Measure,
    offset: int | Column,
    *extra_cols: Column | str,
) -> DataFrame:
    """Convert paired window totals to a change table, appending any ``extra_cols``."""
    return drop_null_rows(paired_totals, "rows", "prev_rows").select(
        *change_columns(windows, measure, offset, mean(), mean("prev_")), *extra_cols
    )


def change_columns(
    windows: WindowGrid,
    measure: Measure,
    offset: int | Column,
    current: Column,
    previous: Column,
) -> list[Column]:
    """Return the eight columns of a change table, given the later window's ``start``."""
    return [
        col(measure.key),
        *windows.bounds(col("start") - offset, "prev_"),
        previous.alias(f"prev_{measure.average}"),
        *windows.bounds(col("start")),
        current.alias(measure.average),
        percentage_change(current, previous).alias("percentage_increase"),
    ]
