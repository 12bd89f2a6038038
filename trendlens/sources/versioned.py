"""Parquet tables supporting replace and upsert without deleting data or exposing partial writes."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession

from trendlens.sources import folders
from trendlens.sources.tables import Schema, create_empty_table, write_partitioned
from trendlens.sources.versions import Version, VersionLog

_PARTITION_COLUMN = "part"


class VersionedTable:
    """A single-writer table that commits each write as a new ``version=N`` folder.

    A version contains only the partitions it rewrote, plus a manifest that maps every current
    partition to its folder. ``partition`` must evaluate to a non-null number or date, and should
    have at most a few thousand distinct values. It is optional if the table is only ever replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition: Column | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition = partition
        self._log = VersionLog(spark, path)

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Return a snapshot of the table or the given partitions, unaffected by later writes."""
        partition_paths = self._log.latest().parts
        names = (
            partition_paths.keys()
            if partitions is None
            else partition_paths.keys() & map(str, partitions)
        )
        return self._read(partition_paths[name] for name in names)

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``."""
        self._commit(rows, Version(self._log.latest().number + 1))

    def upsert(
        self,
        updates: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        label: str | None = None,
    ) -> None:
        """Rewrite the partitions affected by ``updates`` with ``merge(existing_df, updates)``.

        This is a no-op if the latest version has the same ``label``, so a stream can safely replay
        its last batch after a crash.
        """
        if self.partition is None:
            raise ValueError("Only a partitioned table can be upserted")
        latest = self._log.latest()
        if label is not None and label == latest.label:
            return
        updates = updates.persist()
        try:
            partitions_df = updates.select(self.partition.cast("string")).distinct()
            affected_partitions = {name for (name,) in partitions_df.collect()}
            if affected_partitions:
                existing_df = self._read(
                    latest.parts[name]
                    for name in affected_partitions & latest.parts.keys()
                )
                unchanged_partitions = {
                    name: path
                    for name, path in latest.parts.items()
                    if name not in affected_partitions
                }
                self._commit(
                    merge(existing_df, updates),
                    Version(latest.number + 1, label, unchanged_partitions),
                )
        finally:
            updates.unpersist()

    def unused_folders(self) -> list[str]:
        """List the folders that the table no longer references, for a retention job to remove."""
        latest = self._log.latest()
        active_paths = {f"{self.path}/{part}" for part in latest.parts.values()}
        unused_paths = []
        for number, version_dir in self._log.listed().items():
            if number < latest.number:
                partition_paths = set(
                    folders.list_partition_folders(
                        self.spark, version_dir, _PARTITION_COLUMN
                    ).values()
                )
                unused_paths += (
                    sorted(partition_paths - active_paths)
                    if partition_paths & active_paths
                    else [version_dir]
                )
        return unused_paths

    def _read(self, partition_paths: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{part}" for part in partition_paths]
        if not paths:
            return create_empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _commit(self, rows: DataFrame, version: Version) -> None:
        with self._log.committing(version) as staging_path:
            if self.partition is None:
                rows.write.parquet(staging_path)
                version.parts[""] = version.name
            else:
                write_partitioned(
                    rows.withColumn(_PARTITION_COLUMN, self.partition),
                    staging_path,
                    _PARTITION_COLUMN,
                )
                for value in folders.list_partition_folders(
                    self.spark, staging_path, _PARTITION_COLUMN
                ):
                    version.parts[value] = f"{version.name}/{_PARTITION_COLUMN}={value}"
