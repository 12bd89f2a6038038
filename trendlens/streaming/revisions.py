"""Provisional averages for open windows, with their revision history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from trendlens.functions.durations import Duration
from trendlens.functions.times import utc_date
from trendlens.functions.windows import DEFAULT_DELAY, WEEK_WINDOWS, Windows
from trendlens.operators.totals import AGE, mean
from trendlens.sources.tables import append_once
from trendlens.streaming.sinks import StreamJob, to_foreach_batch
from trendlens.streaming.windows import aggregate_closed_windows

REVISIONS_SCHEMA = (
    "nationality string, start_time timestamp, end_time timestamp, delivery date, "
    "observations bigint, avg_age double"
)


def append_revisions(
    observations: DataFrame,
    path: str,
    checkpoint: str,
    windows: Windows = WEEK_WINDOWS,
    delay: Duration = DEFAULT_DELAY,
) -> StreamJob:
    """Append a revision for each open window that a batch updates.

    ``delivery`` is the UTC date of the window's latest ``received_at``. Once the watermark passes
    a window, it accepts no more rows and its state is evicted.
    """
    aggregates = [*AGE.totals(), utc_date(F.max("received_at")).alias("delivery")]
    revisions = aggregate_closed_windows(
        observations, windows, delay, ["nationality"], aggregates
    ).select(
        "nationality",
        *windows.bounds(col("start")),
        "delivery",
        col("rows").alias("observations"),
        mean().alias("avg_age"),
    )

    def append_batch(batch: DataFrame, label: str) -> None:
        append_once(batch, path, label)

    return to_foreach_batch(revisions, append_batch, checkpoint, output_mode="update")
