"""Command-line interface: ``python -m trendlens <command>``."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count, current_timestamp, lit
from pyspark.sql.streaming import DataStreamReader

from trendlens.functions.durations import to_seconds
from trendlens.operators.maintenance import compact_changes
from trendlens.operators.payloads import land_payloads, validate_payloads
from trendlens.operators.ranking import LEADERBOARD_SIZE
from trendlens.plans.catalog import JOBS
from trendlens.reports import Report
from trendlens.settings import Settings
from trendlens.sources import schemas
from trendlens.sources.tables import filter_by_period, read_file_tree
from trendlens.sources.versioned import VersionedTable
from trendlens.streaming.sinks import StreamJob
from trendlens.tracker import CheckpointMismatchError, Tracker

# Maps each setting to its environment variable and help text.
_SETTINGS = {
    "input_dir": ("INPUT_DIR", "folder of JSON Lines message files"),
    "output_dir": ("OUTPUT_DIR", "folder of the change table"),
    "checkpoint_dir": ("CHECKPOINT_DIR", "folder of the stream's checkpoint"),
    "results_dir": ("RESULTS_DIR", "folder for reports"),
    "window": ("WINDOW_DURATION", "window length, by default 1 minute"),
    "slide": ("SLIDE_DURATION", "time between windows, by default 10 seconds"),
    "delay": (
        "WATERMARK_DURATION",
        "how long to wait for late rows, by default 5 minutes",
    ),
    "output_format": ("OUTPUT_FORMAT", "parquet (the default) or console"),
    "offset": ("OFFSET_DURATION", "how far back to compare, by default one slide"),
}
_DIR_SETTINGS = [name for name in _SETTINGS if name.endswith("_dir")]
_PAYLOAD_SCHEMAS = {"parquet": schemas.TABLE_SCHEMAS["payloads"], "text": "body string"}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "root" in args:
        try:
            args.settings = _build_settings(args)
        except ValueError as error:
            parser.error(str(error))
    try:
        args.command(args)
    except CheckpointMismatchError as error:
        parser.error(f"{error}; use new checkpoint and output folders")


def _build_parser() -> argparse.ArgumentParser:
    common_opts, payload_opts, stream_opts, ranking_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    common_opts.add_argument(
        "--root", help="parent of any of the four folders that is not given"
    )
    for name, (env_var, help_text) in _SETTINGS.items():
        common_opts.add_argument(
            f"--{name.replace('_', '-')}",
            default=os.getenv(env_var),
            help=f"{help_text} [${env_var}]",
        )
    common_opts.add_argument(
        "--whole-groups",
        action="store_true",
        help="average the groups that hold a nationality",
    )
    payload_opts.add_argument(
        "payloads", help="Parquet with a body column, or text with a body per line"
    )
    payload_opts.add_argument(
        "--payload-format", choices=_PAYLOAD_SCHEMAS, default="parquet"
    )
    stream_opts.add_argument(
        "--once", action="store_true", help="stop when the waiting files are done"
    )
    stream_opts.add_argument(
        "--every", type=to_seconds, default="1 second", help="time between batches"
    )
    stream_opts.add_argument(
        "--max-files", type=int, help="most files to take in one batch"
    )
    ranking_opts.add_argument(
        "--places", type=int, default=LEADERBOARD_SIZE, help="size of a leaderboard"
    )

    parser = argparse.ArgumentParser(
        prog="trendlens", description="Windowed trend analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser

    add_command("ingest", _ingest, common_opts, payload_opts)
    add_command("receive", _receive, common_opts, payload_opts, stream_opts)
    add_command("track", _track, common_opts, stream_opts)
    add_command("rank", _rank, common_opts, stream_opts, ranking_opts)
    report_parser = add_command("report", _report, common_opts, ranking_opts)
    report_parser.add_argument("kind", choices=("moving-average", "top"))
    report_parser.add_argument(
        "--since", type=_parse_datetime, help="first window start; UTC unless offset"
    )
    report_parser.add_argument(
        "--until", type=_parse_datetime, help="first window start to leave out"
    )
    source_group = report_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--backfill", metavar="TABLE", help="report on a backfilled table instead"
    )
    source_group.add_argument(
        "--all-files",
        action="store_true",
        help="read every Parquet file under the output folder",
    )
    add_command("run", _run, common_opts, payload_opts)
    add_command("backfill", _backfill, common_opts).add_argument(
        "table", help="folder for the result"
    )
    add_command("compact", _compact, common_opts).add_argument(
        "table", help="new folder for the result"
    )
    add_command("archive", _archive, common_opts).add_argument(
        "--older-than",
        type=to_seconds,
        default="1 day",
        help="least age of the files to take",
    )
    add_command("jobs", _list_jobs)
    job_parser = add_command("job", _job)
    job_parser.add_argument("name", choices=JOBS, metavar="name")
    job_parser.add_argument("data_dir", help="folder of the input tables")
    job_parser.add_argument(
        "--save", help="new folder to store the result in, instead of showing it"
    )
    return parser


def _parse_datetime(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _build_settings(args: argparse.Namespace) -> Settings:
    overrides = {
        name: getattr(args, name)
        for name in _SETTINGS
        if getattr(args, name) is not None
    }
    if args.root:
        return Settings.under(args.root, whole_groups=args.whole_groups, **overrides)
    missing = [
        f"--{name.replace('_', '-')}" for name in _DIR_SETTINGS if name not in overrides
    ]
    if missing:
        raise ValueError(f"give --root, or {', '.join(missing)}")
    return Settings(whole_groups=args.whole_groups, **overrides)


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("trendlens").getOrCreate()


def _build_tracker(args: argparse.Namespace) -> Tracker:
    return Tracker(_get_spark_session(), args.settings)


def _read_payloads(
    args: argparse.Namespace, reader: DataFrameReader | DataStreamReader
) -> DataFrame:
    reader = reader.format(args.payload_format).schema(
        _PAYLOAD_SCHEMAS[args.payload_format]
    )
    payloads_df = reader.load(args.payloads)
    received_at = (
        col("received_at") if "received_at" in payloads_df.columns else lit(None)
    )
    return payloads_df.withColumn(
        "received_at", coalesce(received_at, current_timestamp())
    )


def _run_stream(args: argparse.Namespace, job: StreamJob) -> None:
    if args.once:
        job.catch_up()
    else:
        job.start(args.every).awaitTermination()


def _print_report_path(report: Report) -> None:
    if report.path is not None:
        print(f"Wrote {report.path}")


def _ingest(args: argparse.Namespace) -> None:
    """Validate request bodies and land them in the input folder."""
    metrics = Observation()
    validated_df = validate_payloads(
        _read_payloads(args, _get_spark_session().read)
    ).observe(metrics, count("*").alias("received"), count("reason").alias("rejected"))
    land_payloads(validated_df, args.settings.input_dir)
    print("Received {received} payloads and rejected {rejected}".format(**metrics.get))


def _receive(args: argparse.Namespace) -> None:
    """Ingest the files of request bodies that appear in a folder, until stopped."""
    reader = _get_spark_session().readStream
    if args.max_files is not None:
        reader = reader.option("maxFilesPerTrigger", args.max_files)
    _run_stream(args, _build_tracker(args).receiver(_read_payloads(args, reader)))


def _track(args: argparse.Namespace) -> None:
    """Stream the input folder into the change table, until stopped."""
    _run_stream(args, _build_tracker(args).job(args.max_files))


def _rank(args: argparse.Namespace) -> None:
    """Stream the input folder into a table of leaderboards, until stopped."""
    _run_stream(args, _build_tracker(args).ranking_job(args.places, args.max_files))


def _compact(args: argparse.Namespace) -> None:
    """Copy the change table into a few files for each day."""
    print(
        f"Stored {compact_changes(_build_tracker(args).changes(), args.table).count()} days in {args.table}"
    )


def _archive(args: argparse.Namespace) -> None:
    """Transfer old message files from the input folder to an archive split by day."""
    print(f"Archived {_build_tracker(args).archive_input(args.older_than)} messages")


def _backfill(args: argparse.Namespace) -> None:
    """Rebuild the changes in batch from every landed file."""
    print(
        f"Stored {_build_tracker(args).backfill(args.table).count()} changes in {args.table}"
    )


def _report(args: argparse.Namespace) -> None:
    """Write a report on the change table."""
    tracker = _build_tracker(args)
    if args.backfill:
        changes_df = VersionedTable(
            tracker.spark, args.backfill, schemas.CHANGES_SCHEMA
        ).read()
    elif args.all_files:
        changes_df = read_file_tree(tracker.spark, args.settings.output_dir)
    else:
        changes_df = tracker.changes(args.since, args.until)
    changes_df = filter_by_period(changes_df, args.since, args.until)
    if args.kind == "top":
        _print_report_path(tracker.top_nationalities_report(args.places, changes_df))
    else:
        _print_report_path(tracker.moving_average_report(changes_df))


def _run(args: argparse.Namespace) -> None:
    """Ingest, catch up and write both reports."""
    for report in _build_tracker(args).run(
        _read_payloads(args, _get_spark_session().read)
    ):
        _print_report_path(report)


def _list_jobs(args: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in JOBS.items():
        print(f"{name:32} {job.summary}")


def _job(args: argparse.Namespace) -> None:
    """Run a ready-made job over a folder of tables."""
    result_df = JOBS[args.name].run(_get_spark_session(), args.data_dir)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=False)
