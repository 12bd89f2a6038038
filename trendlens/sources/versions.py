"""Numbered, atomically committed table versions. Concurrent writers are not supported."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from trendlens.sources import folders

_MANIFEST_FILE = "_manifest.json"


@dataclass(frozen=True)
class Version:
    """A version manifest, holding the commit's ``label`` and the table's active ``parts``."""

    number: int = 0
    label: str | None = None
    parts: dict = field(default_factory=dict)

    @property
    def name(self) -> str:
        """The name of this version's folder."""
        return f"version={self.number:010d}"


class VersionLog:
    """The commit log under ``path``. The writer caches its last version number to avoid listing."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._known: int | None = None

    def listed(self) -> dict[int, str]:
        """Return the existing version folders, keyed by version number."""
        version_dirs = folders.list_partition_folders(
            self._spark, self._path, "version"
        )
        return {int(number): folder for number, folder in version_dirs.items()}

    def latest(self) -> Version:
        """Return the latest version, or version 0 if there is none."""
        number = max(self.listed(), default=0) if self._known is None else self._known
        if number and not folders.exists(self._spark, self._manifest(number)):
            number = max(self.listed(), default=0)
        while folders.exists(self._spark, self._manifest(number + 1)):
            number += 1
        if not number:
            return Version()
        return Version(
            **json.loads(folders.read_text(self._spark, self._manifest(number)))
        )

    @contextmanager
    def committing(self, version: Version) -> Iterator[str]:
        """Yield a staging path, then commit it with the final state of ``version`` as its manifest."""
        with folders.publishing(self._spark, self._path, version.name) as staging_path:
            yield staging_path
            folders.write_text(
                self._spark,
                f"{staging_path}/{_MANIFEST_FILE}",
                json.dumps(asdict(version)),
            )
        self._known = version.number

    def _manifest(self, number: int) -> str:
        return f"{self._path}/{Version(number).name}/{_MANIFEST_FILE}"
