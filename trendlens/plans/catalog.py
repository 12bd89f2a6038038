"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trendlens.plans import (
    averages,
    devices,
    groups,
    intake,
    lateness,
    learning,
    stored,
    streams,
    tracking,
    trends,
)

_JOB_MODULES = (
    intake,
    tracking,
    averages,
    streams,
    stored,
    trends,
    lateness,
    devices,
    groups,
    learning,
)


@dataclass(frozen=True)
class Job:
    """A job function and its optional DuckDB reference query."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        """The first line of the job's docstring."""
        return inspect.getdoc(self.run).splitlines()[0]


JOBS = {
    name: Job(member, getattr(module, f"{name.upper()}_SQL", None))
    for module in _JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
