"""Configuration for a tracker deployment."""

from __future__ import annotations

from dataclasses import dataclass

from trendlens.functions.durations import Duration, to_seconds
from trendlens.functions.windows import DEFAULT_DELAY, Windows

OUTPUT_FORMATS = ("parquet", "console")


@dataclass(frozen=True)
class Settings:
    """Storage paths and windowing options for a tracker, validated on construction.

    ``delay`` is the event-time watermark delay for late observations. ``offset`` is the lag to the
    comparison window and defaults to one slide. With ``whole_groups``, a nationality's average
    includes every participant in the groups it appears in, regardless of their nationality.
    """

    input_dir: str
    output_dir: str
    checkpoint_dir: str
    results_dir: str
    window: Duration = "1 minute"
    slide: Duration = "10 seconds"
    delay: Duration = DEFAULT_DELAY
    output_format: str = "parquet"
    offset: Duration | None = None
    whole_groups: bool = False

    def __post_init__(self) -> None:
        if self.output_format not in OUTPUT_FORMATS:
            raise ValueError(
                f"The output format must be {' or '.join(OUTPUT_FORMATS)}, "
                f"not {self.output_format!r}"
            )
        self.windows.offset(self.offset)
        to_seconds(self.delay)

    @classmethod
    def under(cls, root: str, **options) -> Settings:
        """Build settings whose four directories default to subdirectories of ``root``."""
        names = ("input", "output", "checkpoint", "results")
        return cls(**{f"{name}_dir": f"{root}/{name}" for name in names} | options)

    @property
    def windows(self) -> Windows:
        """The sliding windows defined by ``window`` and ``slide``."""
        return Windows.of(self.window, self.slide)
