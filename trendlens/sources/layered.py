"""A merge-on-read table of partial aggregates. Upsert cost scales with batch, not table, size."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from trendlens.sources.tables import Schema, create_empty_table
from trendlens.sources.versions import Version, VersionLog

# Compaction runs only when the number of layers exceeds this threshold.
LOOSE_LAYERS = 8


class LayeredTable:
    """A table that stores each batch as a separate layer and merges the layers on read.

    ``combine`` reduces rows to one per key, and must be commutative and associative. Compaction
    finds the oldest layer that is no larger than all newer layers combined and merges it with
    them, so both the layer count and write amplification grow only logarithmically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.spark = spark
        self.path = path
        self._nothing = create_empty_table(spark, schema)
        self._combine = combine
        self._log = VersionLog(spark, path)

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the result."""
        layers = self._log.latest().parts
        df = self._read(layers)
        return self._combine(df).select(*df.columns) if len(layers) > 1 else df

    def add(self, rows: DataFrame, label: str) -> None:
        """Upsert a batch unless the latest version has the same ``label``, e.g. after a crash."""
        latest = self._log.latest()
        if label != latest.label:
            latest = self._write(rows, Version(latest.number + 1, label, latest.parts))
        names = list(latest.parts)
        sizes = list(latest.parts.values())
        compactable_indices = [
            i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
        ]
        if len(names) > LOOSE_LAYERS and compactable_indices:
            unchanged_layers = dict(zip(names[: compactable_indices[0]], sizes))
            self._write(
                self._read(names[compactable_indices[0] :]),
                Version(latest.number + 1, label, unchanged_layers),
            )

    def unused_folders(self) -> list[str]:
        """List the folders that the table no longer references, for a retention job to remove."""
        latest = self._log.latest()
        return [
            folder
            for number, folder in self._log.listed().items()
            if number < latest.number and Version(number).name not in latest.parts
        ]

    def _read(self, layers: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{layer}" for layer in layers]
        reader = self.spark.read.schema(self._nothing.schema)
        return reader.parquet(*paths) if paths else self._nothing

    def _write(self, rows: DataFrame, version: Version) -> Version:
        with self._log.committing(version) as staging_path:
            self._combine(rows).write.parquet(staging_path)
            if (
                row_count := self.spark.read.schema(self._nothing.schema)
                .parquet(staging_path)
                .count()
            ):
                version.parts[version.name] = row_count
        return version
