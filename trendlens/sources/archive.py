"""An archive of landed messages, partitioned by day, that keeps the input folder small."""

from __future__ import annotations

import json
import re
import uuid
from datetime import datetime, timedelta, timezone
from pathlib import PurePosixPath
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline

from trendlens.functions import json_text
from trendlens.functions.durations import Duration, to_seconds
from trendlens.functions.times import parse_time, utc_date
from trendlens.sources import folders, schemas
from trendlens.sources.message_files import decode_messages
from trendlens.sources.tables import DAY_COLUMN, read_committed, write_partitioned

ARCHIVE_SCHEMA = f"{schemas.TABLE_SCHEMAS['messages']}, {DAY_COLUMN} date"

_RECEIPT_SCHEMA = "message_id bigint, received_at timestamp"
_SOURCES_MANIFEST_FILE = "_sources.json"


class MessageArchive:
    """A single-writer Parquet table of messages, partitioned by UTC event date.

    Each transfer is staged with a manifest of its input files, and its row count is validated.
    Once it is published, only renames remain, which the next call completes after an interruption.
    Input files are moved to ``_originals`` rather than deleted, preserving any unknown fields.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        """Return the archived messages. ``day`` is null where the timestamp cannot be parsed."""
        if self._pending():
            raise RuntimeError(
                f"A transfer to {self.path} is unfinished; archive again to end it"
            )
        return read_committed(self.spark, self.path, ARCHIVE_SCHEMA)

    def take_from(self, input_dir: str, older_than: Duration = 0) -> int:
        """Archive input files older than ``older_than`` and return their message count."""
        self._finish_transfers()
        entries = self._entries(input_dir, to_seconds(older_than))
        if not entries:
            return 0
        paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", f"{input_dir}/{entry}")
            for entry in entries
        ]
        lines = self.spark.read.text(paths, recursiveFileLookup=True)
        lines = lines.filter(col("value").rlike(r"\S"))

        name = f"transfer={uuid.uuid4().hex}"
        with folders.publishing(
            self.spark, f"{self.path}/_pending", name
        ) as staging_path:
            write_partitioned(_decode_lines(lines), staging_path, DAY_COLUMN)
            read_count = lines.count()
            stored_count = read_committed(
                self.spark, staging_path, ARCHIVE_SCHEMA
            ).count()
            if read_count != stored_count:
                raise RuntimeError(
                    f"{read_count} lines were read but {stored_count} messages stored"
                )
            manifest = {"folder": input_dir, "entries": entries}
            folders.write_text(
                self.spark,
                f"{staging_path}/{_SOURCES_MANIFEST_FILE}",
                json.dumps(manifest),
            )
        self._finish_transfers()
        return stored_count

    def _pending(self) -> dict[str, str]:
        return folders.list_partition_folders(
            self.spark, f"{self.path}/_pending", "transfer"
        )

    def _entries(self, input_dir: str, min_age_seconds: int) -> list[str]:
        """List entries to archive. Each ``batch=`` folder is immutable, so it is a single entry."""
        files = self._files(input_dir, min_age_seconds)
        return sorted({f.split("/")[0] if f.startswith("batch=") else f for f in files})

    def _files(self, folder: str, min_age_seconds: int = 0) -> list[str]:
        """List the relative paths of the files under ``folder`` that are visible to Spark."""
        if not folders.exists(self.spark, folder):
            return []
        files = self.spark.read.text(folder, recursiveFileLookup=True).inputFiles()
        if min_age_seconds:
            cutoff = datetime.now(timezone.utc) - timedelta(seconds=min_age_seconds)
            files = [
                file
                for file in files
                if folders.get_modification_time(self.spark, file) < cutoff
            ]
        root = folders.get_absolute_path(self.spark, folder)
        return [
            str(PurePosixPath(unquote(urlsplit(f).path)).relative_to(root))
            for f in files
        ]

    def _finish_transfers(self) -> None:
        for transfer_id, transfer_dir in self._pending().items():
            originals_dir = f"{self.path}/_originals/{transfer_id}"
            manifest = json.loads(
                folders.read_text(
                    self.spark, f"{transfer_dir}/{_SOURCES_MANIFEST_FILE}"
                )
            )
            for file in self._files(transfer_dir):
                self._move(f"{transfer_dir}/{file}", f"{self.path}/{file}")
            for entry in manifest["entries"]:
                self._move(f"{manifest['folder']}/{entry}", f"{originals_dir}/{entry}")
            self._move(transfer_dir, f"{originals_dir}/_transfer")

    def _move(self, source: str, target: str) -> None:
        if not folders.exists(self.spark, target):
            folders.make_folder(self.spark, target.rpartition("/")[0])
            folders.move_folder(self.spark, source, target)


def _decode_lines(lines: DataFrame) -> DataFrame:
    options = {"timeZone": "UTC", **json_text.UNLIMITED_PARSER_OPTIONS}
    ingestion_metadata = from_json(
        json_text.with_short_keys(col("value")), _RECEIPT_SCHEMA, options
    )
    messages = decode_messages(
        lines.select(inline(array(ingestion_metadata)), "value"), "value"
    )
    return messages.withColumn(DAY_COLUMN, utc_date(parse_time(col("time_text"))))
