"""Short ways to write input rows and read results. Times are seconds from 2024-01-01 UTC."""

from __future__ import annotations

import csv
from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

ORIGIN = datetime(2024, 1, 1, tzinfo=timezone.utc)

_TIME = pa.timestamp("us", "UTC")
_MEMBER_FIELDS = {
    "device_id": pa.int64(),
    "nationality": pa.string(),
    "age": pa.int32(),
}
SCHEMAS = {
    "payloads": {"payload_id": pa.int64(), "received_at": _TIME, "body": pa.string()},
    "messages": {
        "message_id": pa.int64(),
        "received_at": _TIME,
        "time_text": pa.string(),
        "participants": pa.list_(pa.struct(_MEMBER_FIELDS)),
    },
    "observations": {"event_time": _TIME, **_MEMBER_FIELDS, "received_at": _TIME},
    "stored_changes": {
        "nationality": pa.string(),
        "prev_start_time": _TIME,
        "prev_end_time": _TIME,
        "prev_avg_age": pa.float64(),
        "start_time": _TIME,
        "end_time": _TIME,
        "avg_age": pa.float64(),
        "percentage_increase": pa.float64(),
    },
    "run_settings": {
        "setting_id": pa.int64(),
        "window_duration": pa.string(),
        "slide_duration": pa.string(),
        "watermark_duration": pa.string(),
        "output_format": pa.string(),
    },
    "events": {"ts": pa.timestamp("us"), "user_id": pa.int64(), "value": pa.float64()},
    "customer": {"c_custkey": pa.int64(), "c_nationkey": pa.int32()},
    "nation": {"n_nationkey": pa.int32(), "n_name": pa.string()},
}

# Five messages that, in windows of 20 s every 10 s, cover a boundary, a tie, a fall and a gap.
FIVE_MESSAGES = [
    (1, [(1, "US", 20), (2, "IT", 40)]),
    (5, [(3, "FR", 50), (4, "DE", 10)]),
    (10, [(5, "US", 40), (6, "US", 60), (7, "IT", 20)]),
    (15, [(3, "FR", 50), (8, "DE", 30)]),
    (65, [(9, "US", 30)]),
]

# A message late enough to close the windows of all five.
WATERMARK_ADVANCE_MESSAGE = (600, [(0, "ZZ", 1)])


def timestamp_at(seconds: float | None) -> datetime | None:
    """Return the time that many seconds after the origin."""
    return None if seconds is None else ORIGIN + timedelta(seconds=seconds)


def time_text(seconds: float) -> str:
    """Write a time the way senders do."""
    return timestamp_at(seconds).replace(tzinfo=None).isoformat(" ")


def make_arrow_table(name: str, records) -> pa.Table:
    """Build an input table from tuples in column order."""
    columns = SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in records], pa.schema(columns)
    )


def table(spark: SparkSession, name: str, records) -> DataFrame:
    """Build an input DataFrame from tuples in column order."""
    return spark.createDataFrame(make_arrow_table(name, records))


def payloads(spark: SparkSession, bodies) -> DataFrame:
    """Build payloads, numbered from 0 and received a second apart."""
    return table(
        spark, "payloads", [(n, timestamp_at(n), body) for n, body in enumerate(bodies)]
    )


def make_messages_df(spark: SparkSession, records) -> DataFrame:
    """Build messages from ``(time or text, members[, received])``, numbered from 0."""

    def row(number, time, members, received=0):
        text = time_text(time) if isinstance(time, (int, float)) else time
        return number, timestamp_at(received), text, members

    return table(
        spark, "messages", [row(n, *record) for n, record in enumerate(records)]
    )


def make_observations_df(spark: SparkSession, records) -> DataFrame:
    """Build observations from ``(time, device, nationality, age[, received])``."""

    def row(time, device, nationality, age, received=None):
        return (
            timestamp_at(time),
            device,
            nationality,
            age,
            timestamp_at((time or 0) if received is None else received),
        )

    return table(spark, "observations", [row(*record) for record in records])


def make_change_row(nationality, start, increase, prev_age=40.0, age=41.0):
    """Build one row of a change table of 1-minute windows every 10 seconds."""
    earlier = timestamp_at(start - 10), timestamp_at(start + 50), prev_age
    return (
        nationality,
        *earlier,
        timestamp_at(start),
        timestamp_at(start + 60),
        age,
        increase,
    )


def changes(spark: SparkSession, records) -> DataFrame:
    """Build a change table from ``(nationality, start, increase[, previous age, age])``."""
    return table(
        spark, "stored_changes", [make_change_row(*record) for record in records]
    )


def rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Return some or all columns as sorted tuples, nulls first, with times as seconds."""

    def plain(value):
        return (
            (value - ORIGIN).total_seconds() if isinstance(value, datetime) else value
        )

    records = result.select(*(columns or "*")).toArrow().to_pylist()
    return sort_nulls_first(
        tuple(plain(value) for value in record.values()) for record in records
    )


def sort_nulls_first(records) -> list[tuple]:
    """Sort tuples with nulls first."""
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def count_landed_lines(folder: Path) -> Counter:
    """Count the lines in the files of an input folder."""
    texts = (file.read_text(encoding="utf-8") for file in folder.rglob("part-*"))
    return Counter(line for text in texts for line in text.splitlines())


def read_report_rows(path: str) -> list[dict]:
    """Read a report's files in name order, as any CSV reader would."""
    lines = []
    for file in sorted(Path(path).glob("*.csv")):
        with open(file, newline="", encoding="utf-8") as text:
            lines += csv.DictReader(text)
    return lines
