"""Top-N leaderboards of percentage changes, and rank movements over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    dense_rank,
    desc_nulls_last,
    inline,
    isnan,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from trendlens.functions.durations import Duration, to_seconds
from trendlens.functions.times import shift_time, time_bucket, utc_month
from trendlens.functions.windows import MINUTE_WINDOWS
from trendlens.operators.ordered import aggregate_consecutive_runs

LEADERBOARD_SIZE = 3
WINDOW_BOUNDS = ("prev_start_time", "prev_end_time", "start_time", "end_time")


def top_movers(
    changes_df: DataFrame,
    top_n: int = LEADERBOARD_SIZE,
    key: str = "nationality",
    bucket: Duration | None = None,
    may_repeat: bool = False,
) -> DataFrame:
    """Return the ``top_n`` highest changes per window, or per ``bucket`` of start times.

    Adds ``rank``. Null changes sort last, and ties are broken by key and then by time, so the
    result is deterministic. Each task applies the top-N limit locally before the shuffle. If
    ``may_repeat`` is set, duplicate rows share a rank and are deduplicated after the top-N filter.
    """
    if top_n < 1:
        raise ValueError("A leaderboard needs at least one place")
    period = col("start_time") if bucket is None else time_bucket("start_time", bucket)
    rank_window = Window.partitionBy("_period").orderBy(
        desc_nulls_last("percentage_increase"), key, "start_time"
    )
    rank = (dense_rank() if may_repeat else row_number()).over(rank_window)
    ranked_df = changes_df.withColumn("_period", period).withColumn("rank", rank)
    ranked_df = ranked_df.filter(col("rank") <= top_n)
    return (
        ranked_df.dropDuplicates(["_period", "rank"]) if may_repeat else ranked_df
    ).drop("_period")


def leaderboard(
    changes_df: DataFrame,
    top_n: int = LEADERBOARD_SIZE,
    key: str = "nationality",
    may_repeat: bool = False,
) -> DataFrame:
    """Return each window's leaderboard: previous and current window bounds, key, rank and change."""
    ranked_df = top_movers(changes_df, top_n, key, may_repeat=may_repeat)
    return ranked_df.select(*WINDOW_BOUNDS, key, "rank", "percentage_increase")


def rank_risers_and_fallers(
    changes_df: DataFrame, top_n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Rank each window's increases and decreases separately by magnitude. Ties share a rank."""
    change = col("percentage_increase")
    rank_window = Window.partitionBy("start_time", "direction").orderBy(
        F.abs(change).desc()
    )
    return (
        changes_df.filter((change != 0) & ~isnan(change))
        .withColumn("direction", when(change > 0, "up").otherwise("down"))
        .withColumn("rank", F.rank().over(rank_window))
        .filter(col("rank") <= top_n)
        .select("start_time", "end_time", "direction", "rank", "nationality", change)
    )


def compute_rank_changes(
    leaderboards_df: DataFrame, slide: Duration = MINUTE_WINDOWS.slide
) -> DataFrame:
    """Classify each nationality's rank change relative to the leaderboard one slide earlier."""
    rank = col("rank")
    prev_rank = col("prev_rank")
    null_rank = lit(None).cast("int")

    def build_rank_struct(
        start_time: Column, previous: Column, current: Column
    ) -> Column:
        return struct(
            start_time.alias("start_time"),
            previous.alias("prev_rank"),
            current.alias("rank"),
        )

    rank_entries = array(
        build_rank_struct(col("start_time"), null_rank, rank),
        build_rank_struct(shift_time("start_time", to_seconds(slide)), rank, null_rank),
    )
    movement = (
        when(prev_rank.isNull(), "entered")
        .when(rank.isNull(), "left")
        .when(rank < prev_rank, "up")
        .when(rank > prev_rank, "down")
        .otherwise("same")
    )
    return (
        leaderboards_df.select("nationality", inline(rank_entries))
        .repartition("start_time")
        .groupBy("start_time", "nationality")
        .agg(F.max(prev_rank).alias("prev_rank"), F.max(rank).alias("rank"))
        .withColumn("places", count(rank).over(Window.partitionBy("start_time")))
        .filter(col("places") > 0)
        .select("start_time", "nationality", prev_rank, rank, movement.alias("move"))
    )


def compute_monthly_standings(
    leaderboards_df: DataFrame, slide: Duration = MINUTE_WINDOWS.slide
) -> DataFrame:
    """Count top-three ranks and find the longest leaderboard streak per nationality and UTC month."""
    rank_by_column = {"firsts": 1, "seconds": 2, "thirds": 3}
    streaks_df = aggregate_consecutive_runs(
        leaderboards_df.withColumn("month", utc_month("start_time")),
        ["month", "nationality"],
        "start_time",
        to_seconds(slide),
        count("*").alias("boards"),
        F.min("start_time").alias("stay_start"),
        *(
            count_if(col("rank") == rank).alias(name)
            for name, rank in rank_by_column.items()
        ),
    )
    return streaks_df.groupBy("month", "nationality").agg(
        *(F.sum(name).alias(name) for name in rank_by_column),
        F.max("boards").alias("longest_stay"),
        min_by("stay_start", struct(-col("boards"), "stay_start")).alias("stay_start"),
    )
