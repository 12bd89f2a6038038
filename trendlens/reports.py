"""Moving average and top nationalities reports built from a change table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from trendlens.functions.durations import Duration
from trendlens.functions.windows import MINUTE_WINDOWS
from trendlens.operators.ordered import with_global_row_number
from trendlens.operators.ranking import LEADERBOARD_SIZE, WINDOW_BOUNDS, top_movers
from trendlens.sources.exports import export_report
from trendlens.sources.scratch import checkpoint_partitions, materialize
from trendlens.sources.tables import file_position_hash

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """A report's rows and output path. The path is ``None`` if nothing was written."""

    rows: DataFrame
    path: str | None


def write_moving_average_report(
    changes: DataFrame, results_dir: str, numbered: bool = False
) -> Report:
    """Export all stored rows in time order. If there are none, log a warning and skip the write.

    ``changes`` must be read directly from Parquet files. If ``numbered`` is set, the returned rows
    have a leading ``line_no`` column with their position in the report.
    """
    if changes.isEmpty():
        logger.warning(
            "No stored changes were found, so no moving average report was written"
        )
        report_df, path = changes, None
    else:
        # Salt the sort key with the file position hash to spread duplicate rows across tasks.
        report_df = changes.orderBy(
            "prev_start_time", "start_time", "nationality", file_position_hash()
        )
        report_df = checkpoint_partitions(report_df) if numbered else report_df
        path = export_report(report_df, results_dir, "moving_avg")
    return Report(
        with_global_row_number(report_df, "line_no") if numbered else report_df, path
    )


def write_top_nationalities_report(
    changes: DataFrame,
    results_dir: str,
    bucket: Duration = MINUTE_WINDOWS.slide,
    size: int = LEADERBOARD_SIZE,
) -> Report:
    """Export the nationalities with the highest change in each ``bucket`` of start times.

    Duplicate rows are counted once.
    """
    leaderboards = top_movers(changes, size, bucket=bucket, may_repeat=True)
    report_df = materialize(leaderboards.select(*WINDOW_BOUNDS, "nationality", "rank"))
    return Report(report_df, export_report(report_df, results_dir, "top_nationalities"))
