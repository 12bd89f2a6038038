"""The application: ingest messages, stream them into a change table, and generate reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trendlens.functions.durations import Duration
from trendlens.operators.averages import window_changes
from trendlens.operators.messages import GROUP_AGE, flatten, group_memberships
from trendlens.operators.payloads import land_payloads, validate_payloads
from trendlens.operators.ranking import LEADERBOARD_SIZE
from trendlens.operators.totals import AGE, Measure
from trendlens.reports import (
    Report,
    write_moving_average_report,
    write_top_nationalities_report,
)
from trendlens.settings import Settings
from trendlens.sources import folders, schemas
from trendlens.sources.archive import MessageArchive
from trendlens.sources.message_files import read_messages, stream_messages
from trendlens.sources.tables import read_period
from trendlens.sources.versioned import VersionedTable
from trendlens.streaming.clock import CLOCK_OFFSET_SECONDS
from trendlens.streaming.ingest import land_stream
from trendlens.streaming.leaderboards import append_leaderboards
from trendlens.streaming.sinks import StreamJob, to_console, to_daily_table
from trendlens.streaming.sizing import tune_for_backlog
from trendlens.streaming.windows import closed_changes


class CheckpointMismatchError(ValueError):
    """Raised when a stream's checkpoint is incompatible with its settings or existing output."""


class Tracker:
    """The pipeline for one deployment. Steps can run in separate processes and never delete files."""

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.spark = spark
        self.settings = settings
        self.archive = MessageArchive(spark, f"{settings.results_dir}/archive")

    def ingest(self, payloads_df: DataFrame) -> DataFrame:
        """Write valid ``body`` values to the input directory and return each payload's status."""
        return land_payloads(validate_payloads(payloads_df), self.settings.input_dir)

    def receiver(self, payloads_df: DataFrame) -> StreamJob:
        """Build the streaming job that ingests payloads and logs to ``<results_dir>/intake``."""
        settings = self.settings
        log_dir = f"{settings.results_dir}/intake"
        checkpoint_path = f"{settings.checkpoint_dir}/intake"
        return land_stream(payloads_df, settings.input_dir, log_dir, checkpoint_path)

    def job(self, max_files: int | None = None) -> StreamJob:
        """Build the streaming job from the input directory to the change table or the console.

        Each micro-batch reads at most ``max_files`` files. The table is partitioned by UTC day.
        """
        changes_df = self._closed_changes(max_files)
        output_dir = self.settings.output_dir
        if self.settings.output_format == "console":
            return to_console(changes_df, self._checkpoint("console"))
        return to_daily_table(
            changes_df, output_dir, self._checkpoint("parquet", output_dir)
        )

    def catch_up(self) -> StreamingQuery:
        """Run :meth:`job` on the backlog, scaling parallelism to the input directory's size."""
        input_size = folders.get_total_size(self.spark, self.settings.input_dir)
        return tune_for_backlog(self.job(), input_size, "json").catch_up()

    def ranking_job(
        self, size: int = LEADERBOARD_SIZE, max_files: int | None = None
    ) -> StreamJob:
        """Build the streaming job from the input directory to ``<results_dir>/leaderboards``."""
        output_path = f"{self.settings.results_dir}/leaderboards"
        checkpoint_path = self._checkpoint("leaderboards", output_path)
        return append_leaderboards(
            self._closed_changes(max_files), output_path, checkpoint_path, size
        )

    def changes(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read the changes committed by the stream, optionally filtered by start time."""
        return read_period(self.spark, self.settings.output_dir, since, until)

    def archive_input(self, older_than: Duration = "1 day") -> int:
        """Move old input files to the archive and return the number of messages archived.

        The streams cannot read archived files, so ``older_than`` must exceed their maximum lag.
        """
        return self.archive.take_from(self.settings.input_dir, older_than)

    def backfill(self, output_path: str) -> DataFrame:
        """Recompute changes from all messages, including late and archived, into a separate table.

        The result replaces any previous backfill at ``output_path`` and is read back from there.
        """
        settings = self.settings
        messages_df = read_messages(self.spark, settings.input_dir)
        if folders.exists(self.spark, self.archive.path):
            messages_df = messages_df.union(
                self.archive.read().select(*messages_df.columns)
            )
        records_df, measure = self._measured(messages_df)
        table = VersionedTable(self.spark, output_path, schemas.CHANGES_SCHEMA)
        table.replace(
            window_changes(records_df, settings.windows, measure, settings.offset)
        )
        return table.read()

    def moving_average_report(self, changes_df: DataFrame | None = None) -> Report:
        """Export the change table, or a stored ``changes_df``, in chronological order."""
        source_df = self.changes() if changes_df is None else changes_df
        return write_moving_average_report(source_df, self.settings.results_dir)

    def top_nationalities_report(
        self, size: int = LEADERBOARD_SIZE, changes_df: DataFrame | None = None
    ) -> Report:
        """Export the top changes per slide from the change table or a stored ``changes_df``."""
        settings = self.settings
        source_df = self.changes() if changes_df is None else changes_df
        return write_top_nationalities_report(
            source_df, settings.results_dir, settings.slide, size
        )

    def run(self, payloads_df: DataFrame) -> tuple[Report, Report]:
        """Ingest payloads, bring the change table up to date, and write both reports."""
        self.ingest(payloads_df)
        self.catch_up()
        return self.moving_average_report(), self.top_nationalities_report()

    def _closed_changes(self, max_files: int | None) -> DataFrame:
        settings = self.settings
        records_df, measure = self._measured(
            stream_messages(self.spark, settings.input_dir, max_files)
        )
        return closed_changes(
            records_df, settings.windows, settings.delay, measure, settings.offset
        )

    def _checkpoint(self, sink_name: str, table_path: str | None = None) -> str:
        """Return a sink's checkpoint path, raising if using it would corrupt the output table.

        Each sink has its own checkpoint, so console runs do not cause table sinks to skip messages.
        """
        spark = self.spark
        settings = self.settings
        windows = self.settings.windows
        checkpoint_path = f"{settings.checkpoint_dir}/{sink_name}"
        # Using a new checkpoint with a non-empty table would skip or duplicate batches.
        if (
            table_path
            and folders.has_entries(spark, table_path)
            and not folders.exists(spark, checkpoint_path)
        ):
            raise CheckpointMismatchError(
                f"{table_path} is not empty, but {checkpoint_path} did not write it"
            )

        expected_settings = (
            f"window {windows.length} s, slide {windows.slide} s, "
            f"offset {windows.offset(settings.offset)} s, whole groups {settings.whole_groups}, "
            f"clock lead {CLOCK_OFFSET_SECONDS} s"
        )
        stored_settings = folders.read_or_create_text_file(
            spark, settings.checkpoint_dir, f"{sink_name}.settings", expected_settings
        )
        if stored_settings != expected_settings:
            raise CheckpointMismatchError(
                f"{checkpoint_path} was made with {stored_settings}, not with {expected_settings}"
            )
        return checkpoint_path

    def _measured(self, messages_df: DataFrame) -> tuple[DataFrame, Measure]:
        if self.settings.whole_groups:
            return group_memberships(messages_df), GROUP_AGE
        return flatten(messages_df), AGE
