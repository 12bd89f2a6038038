"""Streaming jobs that emit averages, changes and leaderboards as their windows close."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from trendlens.functions.durations import DAY, WEEK
from trendlens.operators.cleaning import drop_null_rows
from trendlens.operators.messages import GROUP_AGE, group_memberships
from trendlens.plans import sql
from trendlens.plans.averages import (
    GROUP_MEMBERSHIP_AVERAGE_SQL,
    SPECIFIED_TOP_MOVERS_SQL,
)
from trendlens.sources.scratch import new_scratch_path
from trendlens.sources.tables import read_committed, read_table
from trendlens.streaming import leaderboards, replay
from trendlens.streaming.fan_out import TrendTables, fan_out
from trendlens.streaming.revisions import REVISIONS_SCHEMA, append_revisions
from trendlens.streaming.windows import (
    closed_averages,
    closed_averages_with_changes,
    closed_changes,
)


def _store_leaderboards(changes_df: DataFrame, source: replay.Backlog) -> DataFrame:
    spark = changes_df.sparkSession
    base_dir = new_scratch_path(spark, "boards")
    source.play(
        leaderboards.append_leaderboards(
            changes_df, f"{base_dir}/table", f"{base_dir}/checkpoint"
        )
    )
    return read_committed(spark, f"{base_dir}/table", leaderboards.LEADERBOARD_SCHEMA)


def stream_moving_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each nationality's 1-minute average age as its window closes."""
    source = replay.Backlog(spark, sf_dir, "observations")
    return replay.capture_stream_output(
        closed_averages(source.stream()).drop("values"), source.play
    )


STREAM_MOVING_AVERAGE_SQL = sql.filter_closed_windows(
    sql.average_by_window(sql.explode_windows(sql.OBSERVATIONS)), sql.OBSERVATIONS
)


def stream_late_observations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Average observations replayed in weekly batches, counting late rows only in open windows."""
    batched_df = replay.split_by_week(read_table(spark, sf_dir, "observations"))
    source = replay.Replay(batched_df.drop("device_id", "received_at"))
    return replay.capture_stream_output(
        closed_averages(source.stream()).drop("values"), source.play
    )


STREAM_LATE_OBSERVATIONS_SQL = sql.filter_closed_windows(
    sql.average_by_window(
        sql.explode_open_windows(sql.OBSERVATIONS, "date_trunc('week', received_at)")
    ),
    sql.OBSERVATIONS,
)


def stream_group_membership_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the average age of the groups containing each nationality as each window closes."""
    source = replay.Backlog(spark, sf_dir, "messages")
    averages_df = closed_averages(
        group_memberships(source.stream()), measure=GROUP_AGE
    ).drop("values")
    return replay.capture_stream_output(
        averages_df.withColumnRenamed("observations", "messages"), source.play
    )


STREAM_GROUP_MEMBERSHIP_AVERAGE_SQL = sql.filter_closed_windows(
    f"(SELECT * EXCLUDE (ages) FROM ({GROUP_MEMBERSHIP_AVERAGE_SQL}))", sql.MEMBERS
)


def stream_day_over_day_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each closed window's change from the same window a day earlier."""
    source = replay.Backlog(spark, sf_dir, "observations")
    return replay.capture_stream_output(
        closed_changes(source.stream(), offset="1 day"), source.play
    )


STREAM_DAY_OVER_DAY_CHANGE_SQL = sql.filter_closed_windows(
    sql.changes(sql.explode_windows(sql.OBSERVATIONS), offset=86400), sql.OBSERVATIONS
)


def stream_top_movers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the top three nationalities by increase in average age as each window closes."""
    source = replay.Backlog(spark, sf_dir, "observations")
    return _store_leaderboards(closed_changes(source.stream()), source)


STREAM_TOP_MOVERS_SQL = f"""
    SELECT {sql.WINDOW_BOUND_COLUMNS}, nationality, rank, percentage_increase
    FROM {sql.filter_closed_windows(sql.select_top_three(sql.changes(sql.explode_windows(sql.OBSERVATIONS))), sql.OBSERVATIONS)}
"""


def stream_specified_top_movers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the top three day-over-day increases in group average age as each window closes."""
    source = replay.Backlog(spark, sf_dir, "messages")
    memberships_df = group_memberships(source.stream())
    return _store_leaderboards(
        closed_changes(memberships_df, measure=GROUP_AGE, offset="1 day"), source
    )


STREAM_SPECIFIED_TOP_MOVERS_SQL = sql.filter_closed_windows(
    f"({SPECIFIED_TOP_MOVERS_SQL})", sql.MEMBERS
)


def stream_leaderboard_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert top-three leaderboards as their change rows arrive out of order across batches."""
    base_dir = new_scratch_path(spark, "boards")
    changes_df = read_table(spark, sf_dir, "stored_changes")
    source = replay.Replay(
        replay.split_by_hash(changes_df, 3, "nationality", "start_time")
    )
    table = leaderboards.open_leaderboard_table(spark, f"{base_dir}/table")
    source.play_with_restarts(
        leaderboards.upsert_leaderboards(
            source.stream(), table, f"{base_dir}/checkpoint"
        )
    )
    return table.read()


STREAM_LEADERBOARD_UPSERT_SQL = f"""
    SELECT {sql.WINDOW_BOUND_COLUMNS}, nationality, rank, percentage_increase
    FROM {sql.select_top_three(sql.DISTINCT_CHANGES)}"""


def stream_to_tables_and_console(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fan out one stream to the average, change and leaderboard tables and the console.

    Injects one failure after a batch is written to only the first table, then resumes the stream.
    """
    base_dir = new_scratch_path(spark, "trends")
    observations_df = read_table(spark, sf_dir, "observations").drop(
        "device_id", "received_at"
    )
    source = replay.Replay(
        replay.split_by_quantiles(
            drop_null_rows(observations_df, "event_time"), 3, "event_time"
        )
    )
    closed_windows_df = closed_averages_with_changes(source.stream())
    checkpoint_path = f"{base_dir}/checkpoint"
    tables = TrendTables(spark, base_dir)
    failed_batches = []

    def inject_failure(batch_df: DataFrame, batch_label: str) -> None:
        failed_batches.append(batch_label)
        raise InterruptedError("Stopped on purpose, to rehearse a recovery")

    try:
        source.play(
            fan_out(
                closed_windows_df,
                [tables.outputs()[0], inject_failure],
                checkpoint_path,
            )
        )
    except StreamingQueryException:
        if not failed_batches:
            raise
    source.play(fan_out(closed_windows_df, tables.outputs(), checkpoint_path))
    return tables.side_by_side()


STREAM_TO_TABLES_AND_CONSOLE_SQL = f"""
    WITH spread AS {sql.explode_windows(sql.OBSERVATIONS)}, changes AS {sql.changes("spread")}
    SELECT nationality, start_time, a.end_time, a.avg_age, c.end_time IS NOT NULL AS paired,
           c.percentage_increase, rank
    FROM {sql.filter_closed_windows(sql.average_by_window("spread"), sql.OBSERVATIONS)} a
    LEFT JOIN changes c USING (nationality, start_time)
    LEFT JOIN {sql.select_top_three("changes")} b USING (nationality, start_time)
    WHERE nationality IS NOT NULL"""


def stream_provisional_averages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write averages for open 7-day windows after each daily batch, keeping every revision."""
    base_dir = new_scratch_path(spark, "revisions")
    observations_df = read_table(spark, sf_dir, "observations").drop("device_id")
    source = replay.Replay(replay.split_by_period(observations_df, "1 day"))
    source.play(
        append_revisions(source.stream(), f"{base_dir}/table", f"{base_dir}/checkpoint")
    )
    return read_committed(spark, f"{base_dir}/table", REVISIONS_SCHEMA)


STREAM_PROVISIONAL_AVERAGES_SQL = f"""
    SELECT nationality, {sql.bounds(WEEK)}, delivery,
           (sum(count(*)) OVER so_far)::BIGINT AS observations,
           (sum(sum(age)) OVER so_far)::DOUBLE / nullif(sum(count(age)) OVER so_far, 0) AS avg_age
    FROM {sql.explode_open_windows(sql.OBSERVATIONS, "received_at::DATE", WEEK, DAY)}
    GROUP BY nationality, s, delivery
    WINDOW so_far AS (PARTITION BY nationality, s ORDER BY delivery)"""
