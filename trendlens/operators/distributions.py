"""Age distribution statistics over sliding windows.

Ages are low-cardinality integers, so a histogram is as compact as a sketch, merges across panes
just as easily, and gives exact percentiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, sqrt, try_divide, when

from trendlens.functions.windows import HOUR_WINDOWS, WEEK_WINDOWS, Windows
from trendlens.operators.cleaning import drop_null_rows
from trendlens.operators.totals import compute_pane_totals, compute_window_totals


def compute_age_statistics(
    observations: DataFrame, windows: Windows = HOUR_WINDOWS
) -> DataFrame:
    """Return the min, max, median and sample standard deviation of age in each window."""
    median_rank = (col("ages") + 1) / 2
    median = (
        _age_at_rank(floor(median_rank)).cast("double")
        + _age_at_rank(ceil(median_rank))
    ) / 2
    sum_squared_deviations = F.sum(col("rows") * F.pow(col("age") - col("mean"), 2))
    return _aggregate_age_histogram(
        observations,
        windows,
        min_age=F.min("age"),
        max_age=F.max("age"),
        median_age=median,
        stddev_age=sqrt(try_divide(sum_squared_deviations, col("ages") - 1)),
    )


def compute_age_percentiles(
    observations: DataFrame,
    windows: Windows = WEEK_WINDOWS,
    percentiles: Sequence[int] = (10, 50, 90),
) -> DataFrame:
    """Return nearest-rank percentiles of age in each window, as columns such as ``p50``."""
    aggregates = {
        f"p{percentile}": _age_at_rank(col("ages") * percentile / 100)
        for percentile in percentiles
    }
    return _aggregate_age_histogram(observations, windows, **aggregates)


def _age_at_rank(rank: Column) -> Column:
    return F.min(when(col("up_to_age") >= rank, col("age")))


def _aggregate_age_histogram(
    observations: DataFrame, windows: Windows, **aggregates: Column
) -> DataFrame:
    """Aggregate the cumulative age histogram of each nationality and window."""
    keys = ["nationality", "age"]
    panes = compute_pane_totals(
        drop_null_rows(observations, "age"),
        windows.pane,
        keys,
        [count("*").alias("rows")],
    )
    cumulative_window = Window.partitionBy("nationality", "start").orderBy("age")
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    age_count = F.sum("rows").over(unbounded_window)
    return (
        compute_window_totals(panes, windows, keys)
        .withColumns(
            {
                "up_to_age": F.sum("rows").over(cumulative_window),
                "ages": age_count,
                "mean": F.sum(col("rows") * col("age")).over(unbounded_window)
                / age_count,
            }
        )
        .groupBy("nationality", "start", "ages")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .select("nationality", *windows.bounds(col("start")), "ages", *aggregates)
    )
