"""Streaming, batch and end-to-end jobs that run the tracker on recorded messages."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from trendlens.functions.durations import Duration
from trendlens.plans import sql
from trendlens.plans.intake import PARSE_PAYLOAD_OBSERVATIONS_SQL
from trendlens.settings import Settings
from trendlens.sources.message_files import land_messages, wire_fields
from trendlens.sources.scratch import new_scratch_path
from trendlens.sources.tables import read_table
from trendlens.streaming import replay
from trendlens.streaming.progress import BatchProgressLog
from trendlens.tracker import Tracker

logger = logging.getLogger(__name__)

RESTART_AT = datetime(2024, 3, 8, tzinfo=timezone.utc)


def _create_tracker(spark: SparkSession, output_format: str = "parquet") -> Tracker:
    base_dir = new_scratch_path(spark, "tracker")
    return Tracker(spark, Settings.under(base_dir, output_format=output_format))


def _create_message_replay(batched_df: DataFrame, tracker: Tracker) -> replay.Replay:
    wire_format_df = batched_df.select(*wire_fields(), replay.DELIVERY_COLUMN)
    return replay.Replay(wire_format_df, tracker.settings.input_dir, "json")


def stream_age_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the message file backlog into the change table and return its closed windows."""
    tracker = _create_tracker(spark)
    land_messages(read_table(spark, sf_dir, "messages"), tracker.settings.input_dir)
    tracker.catch_up()
    return tracker.changes()


STREAM_AGE_CHANGES_SQL = sql.filter_closed_windows(
    sql.changes(sql.explode_windows(sql.MEMBERS)), sql.MEMBERS
)


def stream_age_changes_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Populate the change table in two runs, the second resuming from the first's checkpoint."""
    tracker = _create_tracker(spark)
    batched_df = replay.split_by_cutoff(
        read_table(spark, sf_dir, "messages"), lit(RESTART_AT)
    )
    _create_message_replay(batched_df, tracker).play_with_restarts(tracker.job())
    return tracker.changes()


STREAM_AGE_CHANGES_RESTART_SQL = sql.filter_closed_windows(
    sql.changes(
        sql.explode_open_windows(
            sql.MEMBERS, f"received_at >= DATE '{RESTART_AT.date()}'"
        )
    ),
    sql.MEMBERS,
)


def stream_age_changes_live(
    spark: SparkSession, sf_dir: str, delivery: Duration = "1 day"
) -> DataFrame:
    """Run the tracker continuously on daily message batches, dropping data behind the watermark.

    The watermark advances only between batches, so a shorter ``delivery`` interval better
    approximates a live stream. Logs the number of late window aggregates dropped.
    """
    tracker = _create_tracker(spark)
    batched_df = replay.split_by_period(read_table(spark, sf_dir, "messages"), delivery)
    with BatchProgressLog(spark) as progress_log:
        progress_df = progress_log.table(
            _create_message_replay(batched_df, tracker).play(tracker.job())
        )
    if dropped_count := progress_df.agg(F.sum("late_rows_dropped")).first()[0]:
        logger.warning("The watermark dropped %d late window totals", dropped_count)
    return tracker.changes()


STREAM_AGE_CHANGES_LIVE_SQL = sql.filter_closed_windows(
    sql.changes(
        sql.explode_open_windows(sql.MEMBERS, "date_trunc('day', received_at)")
    ),
    sql.MEMBERS,
)


def stream_age_changes_console(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the changes to the console sink and return per-batch input and output metrics."""
    tracker = _create_tracker(spark, "console")
    land_messages(read_table(spark, sf_dir, "messages"), tracker.settings.input_dir)
    with BatchProgressLog(spark) as progress_log:
        return progress_log.table(tracker.catch_up())


def backfill_age_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the whole change table in batch from the landed message files."""
    tracker = _create_tracker(spark)
    land_messages(read_table(spark, sf_dir, "messages"), tracker.settings.input_dir)
    return tracker.backfill(new_scratch_path(spark, "backfill"))


BACKFILL_AGE_CHANGES_SQL = sql.changes(sql.explode_windows(sql.MEMBERS))


def payloads_to_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full pipeline from raw payloads to both reports and return the leaderboards."""
    _, top_nationalities = _create_tracker(spark).run(
        read_table(spark, sf_dir, "payloads")
    )
    return top_nationalities.rows


_DECODED = f"({PARSE_PAYLOAD_OBSERVATIONS_SQL})"
PAYLOADS_TO_REPORTS_SQL = f"""
    SELECT {sql.WINDOW_BOUND_COLUMNS}, nationality, rank
    FROM {sql.select_top_three(sql.filter_closed_windows(sql.changes(sql.explode_windows(_DECODED)), _DECODED))}"""
