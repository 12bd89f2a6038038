"""Sliding event-time window specifications."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import timestamp_seconds

from trendlens.functions.durations import Duration, to_seconds
from trendlens.functions.times import floor_to


@dataclass(frozen=True)
class WindowGrid:
    """Half-open windows of ``length`` seconds, one starting at every multiple of ``slide``.

    Either field can be a column, allowing it to vary per row.
    """

    length: int | Column
    slide: int | Column

    def first_start(self, epoch_seconds: Column) -> Column:
        """Return the start of the earliest window containing ``epoch_seconds``."""
        return floor_to(epoch_seconds - self.length, self.slide) + self.slide

    def last_start(self, epoch_seconds: Column) -> Column:
        """Return the start of the latest window containing ``epoch_seconds``."""
        return floor_to(epoch_seconds, self.slide)

    def bounds(self, start: Column, prefix: str = "") -> list[Column]:
        """Build the ``start_time`` and ``end_time`` columns from a window start in epoch seconds."""
        return [
            timestamp_seconds(start).alias(f"{prefix}start_time"),
            timestamp_seconds(start + self.length).alias(f"{prefix}end_time"),
        ]


@dataclass(frozen=True)
class Windows(WindowGrid):
    """Sliding windows with a fixed, validated length and slide."""

    length: int
    slide: int

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.length:
            raise ValueError(
                f"The slide ({self.slide} s) must be positive and no longer than the window "
                f"({self.length} s)"
            )

    @classmethod
    def of(cls, length: Duration, slide: Duration | None = None) -> Windows:
        """Build windows from durations. Omit ``slide`` for tumbling windows."""
        return cls(to_seconds(length), to_seconds(length if slide is None else slide))

    @property
    def pane(self) -> int:
        """The pane size in seconds: the largest bucket size that aligns with every window boundary."""
        return math.gcd(self.length, self.slide)

    def offset(self, duration: Duration | None) -> int:
        """Return the lag to the comparison window in seconds, defaulting to one slide."""
        seconds = self.slide if duration is None else to_seconds(duration)
        if seconds == 0 or seconds % self.slide:
            raise ValueError(
                f"The offset ({seconds} s) must be a positive multiple of the slide "
                f"({self.slide} s)"
            )
        return seconds


MINUTE_WINDOWS = Windows.of("1 minute", "10 seconds")
HOUR_WINDOWS = Windows.of("1 hour", "10 minutes")
WEEK_WINDOWS = Windows.of("7 days", "1 day")

DEFAULT_DELAY = "5 minutes"
