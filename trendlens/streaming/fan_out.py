"""Fan-out from a single stream read to multiple sinks that are consistent after crash recovery."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trendlens.operators.ranking import leaderboard
from trendlens.sources.tables import append_once, read_committed
from trendlens.streaming.console import print_rows
from trendlens.streaming.leaderboards import LEADERBOARD_SCHEMA
from trendlens.streaming.sinks import StreamJob, to_foreach_batch

BatchWriter = Callable[[DataFrame, str], None]

_AVERAGES_SCHEMA = (
    "nationality string, start_time timestamp, end_time timestamp, avg_age double"
)
_ROW_KEY = ["nationality", "start_time"]


def fan_out(
    df: DataFrame, writers: Sequence[BatchWriter], checkpoint: str
) -> StreamJob:
    """Compute each micro-batch once and pass it, with its label, to each writer in order.

    A batch is committed only after the last writer finishes. After a crash, it is replayed to all
    writers with the same label, so they can detect a batch they have already written.
    """

    def write_batch(batch: DataFrame, label: str) -> None:
        batch.persist()
        try:
            if batch.count():
                for writer in writers:
                    writer(batch, label)
        finally:
            batch.unpersist()

    return to_foreach_batch(df, write_batch, checkpoint)


class TrendTables:
    """A stream's ``averages``, ``changes`` and ``boards`` tables, stored under one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def outputs(self) -> list[BatchWriter]:
        """Return writers that store ``closed_averages_with_changes`` batches and print leaderboards."""

        def make_writer(
            name: str, transform: Callable[[DataFrame], DataFrame]
        ) -> BatchWriter:
            return lambda batch, label: append_once(
                transform(batch), f"{self.folder}/{name}", label
            )

        return [
            make_writer(
                "averages", lambda batch: batch.select(*_ROW_KEY, "end_time", "avg_age")
            ),
            make_writer("changes", _changes),
            self._store_and_print_boards,
        ]

    def side_by_side(self) -> DataFrame:
        """Return all averages joined with their ``paired`` flag, percentage increase and rank."""
        averages = read_committed(
            self.spark, f"{self.folder}/averages", _AVERAGES_SCHEMA
        )
        changes = read_committed(self.spark, f"{self.folder}/changes")
        leaderboards = read_committed(
            self.spark, f"{self.folder}/boards", LEADERBOARD_SCHEMA
        )
        # Put the high-cardinality join key first to speed up the sort in a sort-merge join.
        join_keys = ["start_time", "nationality"]
        increases = changes.select(
            *join_keys, "percentage_increase", lit(True).alias("paired")
        )
        is_paired = col("paired").isNotNull().alias("paired")
        return (
            averages.join(increases, join_keys, "left")
            .join(leaderboards.select(*join_keys, "rank"), join_keys, "left")
            .select(*averages.columns, is_paired, "percentage_increase", "rank")
        )

    def _store_and_print_boards(self, batch: DataFrame, label: str) -> None:
        """Rank a batch once for both outputs, caching only the small leaderboard result."""
        leaderboards = _build_leaderboards(batch).persist()
        try:
            append_once(leaderboards, f"{self.folder}/boards", label)
            print_rows(leaderboards, f"Boards of batch {label}")
        finally:
            leaderboards.unpersist()


def _changes(batch: DataFrame) -> DataFrame:
    return batch.filter("paired").drop("paired")


def _build_leaderboards(batch: DataFrame) -> DataFrame:
    return leaderboard(_changes(batch))
