"""Utilities for any Hadoop-compatible file system. Published files are never deleted."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession


class EmptyDraftError(Exception):
    """Raised to abort a :func:`publishing` block when the staged output is empty."""


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def has_entries(spark: SparkSession, path: str) -> bool:
    """Return whether a folder exists and is not empty."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path) and len(file_system.listStatus(hadoop_path)) > 0
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def is_on_local_disk(spark: SparkSession, path: str) -> bool:
    """Return whether a path is on the local file system."""
    file_system, _ = _resolve_hadoop_path(spark, path)
    return file_system.getUri().getScheme() == "file"


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without a URI scheme or percent-encoding."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getPath()


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI from ``DataFrame.inputFiles``."""
    return _get_file_status(spark, uri).getLen()


def get_total_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of everything matching a path or glob, recursively."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = file_system.globStatus(hadoop_path) or ()
    return sum(
        file_system.getContentSummary(status.getPath()).getLength()
        for status in statuses
    )


def get_modification_time(spark: SparkSession, uri: str) -> datetime:
    """Return a file's modification time, given its URI from ``DataFrame.inputFiles``."""
    return datetime.fromtimestamp(
        _get_file_status(spark, uri).getModificationTime() / 1000, timezone.utc
    )


def _get_file_status(spark: SparkSession, uri: str):
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, getattr(spark._jvm, "java.net.URI")(uri)
    )
    return file_system.getFileStatus(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_partition_folders(
    spark: SparkSession, path: str, column: str
) -> dict[str, str]:
    """Map each partition value to its ``column=value`` folder directly under ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return {}
    prefix = f"{column}="
    names = sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return {
        name[len(prefix) :]: f"{path}/{name}"
        for name in names
        if name.startswith(prefix)
    }


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder or file, failing if ``target`` already exists."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


@contextmanager
def publishing(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Yield a staging path to write to, and rename it to ``parent/name`` if the block succeeds.

    Readers never see partial output, provided that the file system renames folders atomically.
    Output from a failed attempt stays under ``_staging``, which Spark's readers skip. If the block
    raises :class:`EmptyDraftError`, its staged output is deleted.
    """
    staging_path = f"{parent}/_staging/{uuid.uuid4().hex}"
    try:
        yield staging_path
    except EmptyDraftError:
        file_system, hadoop_path = _resolve_hadoop_path(spark, staging_path)
        file_system.delete(hadoop_path, True)
    else:
        move_folder(spark, staging_path, f"{parent}/{name}")


def read_or_create_text_file(
    spark: SparkSession, parent: str, name: str, text: str
) -> str:
    """Read the small file ``parent/name``, first creating it with ``text`` if it is missing."""
    if not exists(spark, f"{parent}/{name}"):
        with publishing(spark, parent, name) as staging_path:
            write_text(spark, staging_path, text)
    return read_text(spark, f"{parent}/{name}")
