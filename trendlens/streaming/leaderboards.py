"""Leaderboards maintained incrementally from a stream of changes.

Spark cannot rank a streaming DataFrame, and collecting a window's keys into one row would not
scale. Both jobs rank each micro-batch as a static DataFrame instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlens.functions.times import utc_week
from trendlens.operators.ranking import LEADERBOARD_SIZE, leaderboard
from trendlens.sources.tables import append_once
from trendlens.sources.versioned import VersionedTable
from trendlens.streaming.sinks import StreamJob, to_foreach_batch

LEADERBOARD_SCHEMA = (
    "prev_start_time timestamp, prev_end_time timestamp, start_time timestamp, "
    "end_time timestamp, nationality string, rank int, percentage_increase double"
)


def append_leaderboards(
    changes: DataFrame,
    path: str,
    checkpoint: str,
    size: int = LEADERBOARD_SIZE,
    key: str = "nationality",
) -> StreamJob:
    """Append each window's final leaderboard. All of a window's changes must be in one batch."""

    def append_batch(batch: DataFrame, label: str) -> None:
        append_once(leaderboard(batch, size, key), path, label)

    return to_foreach_batch(changes, append_batch, checkpoint)


def open_leaderboard_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open a leaderboard table, partitioned by week so that updates rewrite only recent data."""
    return VersionedTable(spark, path, LEADERBOARD_SCHEMA, utc_week("start_time"))


def upsert_leaderboards(
    changes: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    size: int = LEADERBOARD_SIZE,
) -> StreamJob:
    """Upsert leaderboards from changes that may be out of order or duplicated.

    A row outside the top ``size`` can never re-enter it, so the stored leaderboard is the only
    state needed.
    """

    def rank_changes(df: DataFrame) -> DataFrame:
        return leaderboard(df, size, may_repeat=True)

    def upsert_batch(batch: DataFrame, label: str) -> None:
        table.upsert(
            rank_changes(batch),
            lambda stored, new: rank_changes(stored.unionByName(new)),
            label,
        )

    return to_foreach_batch(changes, upsert_batch, checkpoint)
