"""Command-line interface for corpus jobs: ``python -m trendlens.llm <job> <tables> <output>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from trendlens.llm import queries

JOBS = (
    queries.document_languages,
    queries.url_verdicts,
    queries.quality_grades,
    queries.near_duplicate_classes,
    queries.repeated_substrings,
    queries.benchmark_overlap,
    queries.personal_data,
    queries.piece_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job over a folder of tables, and store its result as a new Parquet table."""
    parser = argparse.ArgumentParser(prog="trendlens.llm", description=main.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).replace("%", "%%")
        )
        subparser.add_argument("tables", help="folder of the input tables")
        subparser.add_argument(
            "output", help="folder for the result, which must not exist yet"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("trendlens").getOrCreate()
    args.job(spark, args.tables).write.parquet(args.output)
