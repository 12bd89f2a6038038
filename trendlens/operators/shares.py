"""Each nationality's share of observations and contribution to the overall change in mean age."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, timestamp_seconds, try_divide, when

from trendlens.functions.durations import DAY
from trendlens.functions.times import utc_date
from trendlens.functions.windows import HOUR_WINDOWS, Windows
from trendlens.operators.cleaning import drop_null_rows
from trendlens.operators.totals import (
    mean,
    aggregate_measure_by_pane,
    compute_paired_totals,
)


def share_changes(
    observations: DataFrame, windows: Windows = HOUR_WINDOWS
) -> DataFrame:
    """Return each nationality's share of observations in the current and previous windows."""
    row_count = col("rows")
    prev_row_count = col("prev_rows")
    status = (
        when(prev_row_count == 0, "appeared")
        .when(row_count == 0, "vanished")
        .otherwise("stayed")
    )
    return _compute_paired_and_overall_totals(
        drop_null_rows(observations, "nationality"), windows
    ).select(
        "nationality",
        *windows.bounds(col("start")),
        prev_row_count.alias("prev_observations"),
        row_count.alias("observations"),
        try_divide(prev_row_count, "all_prev_rows").alias("prev_share"),
        try_divide(row_count, "all_rows").alias("share"),
        status.alias("status"),
    )


def attribute_daily_change(observations: DataFrame) -> DataFrame:
    """Decompose the daily change in overall mean age by nationality.

    ``age_effect`` comes from the change in a nationality's mean age, and ``mix_effect`` from the
    change in its share. Each day's effects sum to the overall change.
    """
    share = col("count") / col("all_count")
    prev_share = col("prev_count") / col("all_prev_count")
    age = coalesce(mean(), mean("prev_"))
    prev_age = coalesce(mean("prev_"), mean())
    return (
        _compute_paired_and_overall_totals(
            drop_null_rows(observations, "age"), Windows.of(DAY)
        )
        .filter((col("all_count") > 0) & (col("all_prev_count") > 0))
        .select(
            utc_date(timestamp_seconds("start")).alias("day"),
            "nationality",
            prev_share.alias("prev_share"),
            share.alias("share"),
            (share * (age - prev_age)).alias("age_effect"),
            ((share - prev_share) * (prev_age - mean("all_prev_"))).alias("mix_effect"),
        )
    )


def _compute_paired_and_overall_totals(
    observations: DataFrame, windows: Windows
) -> DataFrame:
    """Join each nationality's current and previous window totals to the overall ``all_`` totals."""
    panes_df = aggregate_measure_by_pane(observations, windows.pane)
    paired_df = compute_paired_totals(panes_df, windows, ["nationality"], windows.slide)
    total_cols = [
        name for name in paired_df.columns if name not in ("nationality", "start")
    ]
    paired_df = paired_df.fillna(0, total_cols)
    overall_df = paired_df.groupBy("start").agg(
        *(F.sum(name).alias(f"all_{name}") for name in total_cols)
    )
    return paired_df.join(overall_df, "start")
