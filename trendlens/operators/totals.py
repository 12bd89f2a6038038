"""Additive aggregates over sliding windows, used by all moving averages.

Raw rows are pre-aggregated once into *panes*: time intervals that never cross a window boundary.
Only the pane totals are then replicated to the windows that contain them. The cost of overlapping
windows therefore does not grow with the row count, and hot keys are reduced before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    try_divide,
    when,
)

from trendlens.functions.times import bucket_seconds, floor_to
from trendlens.functions.windows import WindowGrid

# Small enough to spread a key over many tasks, large enough that most panes map to a single block.
_WINDOWS_PER_BLOCK = 512

TOTAL_COLUMNS = ("rows", "count", "sum")

# Intermediate columns used to build windows; the key column must not collide with them.
_WORKING_COLUMNS = {*TOTAL_COLUMNS, "pane", "block", "first", "last", "start", "window"}


@dataclass(frozen=True)
class Measure:
    """Specification of an average: the ``value`` column, grouping ``key`` and timestamp ``time``.

    If ``value`` is a pre-aggregated sum, ``count`` names the column with the number of values summed.
    ``null_key`` controls whether rows with a null key are averaged as their own group.
    """

    value: str = "age"
    key: str = "nationality"
    time: str = "event_time"
    count: str | None = None
    null_key: bool = True

    def __post_init__(self) -> None:
        if self.key.lower() in _WORKING_COLUMNS:
            raise ValueError(
                f"The name {self.key!r} is reserved; rename the key column"
            )

    @property
    def average(self) -> str:
        """The name of the result column."""
        return f"avg_{self.value}"

    def totals(self) -> list[Column]:
        """Return the aggregates ``rows``, ``count`` (of non-null values) and ``sum``."""
        row_count = F.count("*" if self.null_key else self.key)
        value_count = F.count(self.value) if self.count is None else F.sum(self.count)
        return [
            row_count.alias("rows"),
            value_count.alias("count"),
            F.sum(self.value).alias("sum"),
        ]


AGE = Measure()


def mean(prefix: str = "") -> Column:
    """Return ``sum`` divided by ``count``, or null if there were no values."""
    return try_divide(f"{prefix}sum", f"{prefix}count")


def compute_pane_totals(
    df: DataFrame,
    pane_seconds: int,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    time_col: str = "event_time",
) -> DataFrame:
    """Aggregate by ``keys`` and ``pane`` (its start in epoch seconds), excluding null timestamps."""
    # Filter after aggregating: predicate pushdown would evaluate the timestamp expression twice.
    return (
        df.groupBy(*keys, bucket_seconds(time_col, pane_seconds).alias("pane"))
        .agg(*agg_exprs, F.count(time_col).alias("_timed"))
        .filter(col("_timed") > 0)
        .drop("_timed")
    )


def aggregate_measure_by_pane(
    df: DataFrame, pane_seconds: int, measure: Measure = AGE
) -> DataFrame:
    """Return the totals of a measure for each key and pane."""
    return compute_pane_totals(
        df, pane_seconds, [measure.key], measure.totals(), measure.time
    )


def preaggregate_by_pane(
    df: DataFrame, pane_seconds: int, measure: Measure = AGE
) -> DataFrame:
    """Pre-aggregate to one row per key and pane, with the sum and ``count`` of its values."""
    return aggregate_measure_by_pane(df, pane_seconds, measure).select(
        measure.key,
        timestamp_seconds("pane").alias(measure.time),
        col("sum").alias(measure.value),
        "count",
    )


def group_by_window(
    panes_df: DataFrame,
    windows: WindowGrid,
    keys: Sequence[str],
    offset: int | Column = 0,
) -> GroupedData:
    """Group panes by ``keys`` and the ``start`` (epoch seconds) of each window that contains them.

    With an ``offset``, a pane is also assigned to the windows that many seconds after its own.
    Panes are repartitioned into blocks of consecutive windows before being exploded to individual
    windows, so those rows are never shuffled. The grouping therefore includes a ``block`` column.
    """
    pane, block = col("pane"), col("block")
    block_seconds = windows.slide * _WINDOWS_PER_BLOCK

    def build_window_range(first_pane: Column, last_pane: Column) -> Column:
        return struct(
            windows.first_start(first_pane).alias("first"),
            windows.last_start(last_pane).alias("last"),
        )

    shifted_pane = pane + offset
    ranges = when(
        lit(offset) <= windows.length, array(build_window_range(pane, shifted_pane))
    ).otherwise(
        array(
            build_window_range(pane, pane),
            build_window_range(shifted_pane, shifted_pane),
        )
    )
    block_starts = sequence(
        floor_to(col("first"), block_seconds), "last", lit(block_seconds)
    )
    window_starts = sequence(
        greatest("first", block),
        least("last", block + (block_seconds - 1)),
        lit(windows.slide),
    )
    return (
        panes_df.select("*", inline(ranges))
        .withColumn("block", explode(block_starts))
        .repartition(*keys, block)
        .withColumn("start", explode(window_starts))
        .groupBy(*keys, block, "start")
    )


def compute_window_totals(
    panes_df: DataFrame, windows: WindowGrid, keys: Sequence[str]
) -> DataFrame:
    """Sum pane totals per key and non-empty window, identified by ``start`` in epoch seconds."""
    sum_exprs = [
        F.sum(name).alias(name) for name in _get_total_column_names(panes_df, keys)
    ]
    return group_by_window(panes_df, windows, keys).agg(*sum_exprs).drop("block")


def compute_paired_totals(
    panes_df: DataFrame, windows: WindowGrid, keys: Sequence[str], offset: int | Column
) -> DataFrame:
    """Like :func:`compute_window_totals`, plus ``prev_`` totals from ``offset`` seconds earlier.

    A row is returned if either window is non-empty; an empty window has null totals. Both sets
    of totals come from a single aggregation, which avoids a self-join.
    """
    pane, start = col("pane"), col("start")
    condition_by_prefix = {
        "": start <= pane,
        "prev_": pane < start + (windows.length - offset),
    }
    sum_exprs = [
        F.sum(when(is_in_window, col(name))).alias(prefix + name)
        for prefix, is_in_window in condition_by_prefix.items()
        for name in _get_total_column_names(panes_df, keys)
    ]
    return (
        group_by_window(panes_df, windows, keys, offset).agg(*sum_exprs).drop("block")
    )


def _get_total_column_names(panes_df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in panes_df.columns if name not in (*keys, "pane")]
