"""Report exports, written by the executors as folders of CSV files."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from trendlens.sources.tables import Schema

# RFC 4180 quoting that preserves whitespace and distinguishes "" from null (an empty field).
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def export_report(df: DataFrame, results_dir: str, name: str) -> str:
    """Write ``df`` as CSV to ``<results_dir>/<name>_<UTC time>`` and return that path.

    Every file has a header. Sort order is preserved when the files are read in filename order.
    """
    path = f"{results_dir}/{name}_{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%fZ}"
    df.write.options(**_CSV_OPTIONS).csv(path)
    return path


def read_report(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Load an exported report."""
    # Use a random nullValue sentinel, or the reader would also parse quoted empty strings as null.
    options = {**_CSV_OPTIONS, "multiLine": True, "nullValue": uuid.uuid4().hex}
    return spark.read.schema(schema).options(**options).csv(path)
