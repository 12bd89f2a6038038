"""Shifted event time for watermarked streams.

Spark's initial watermark is the Unix epoch, so rows before 1970 would be late from the first
batch. To avoid this, streams shift timestamps 4,000 years forward in their state and shift them
back on output. Spark's progress reports show the shifted time, e.g. 6024 instead of 2024.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import window

from trendlens.functions.durations import DAY, Duration, interval_text
from trendlens.functions.times import shift_time
from trendlens.functions.windows import Windows

STREAM_TIME_COLUMN = "_stream_time"

# Ten full 400-year Gregorian calendar cycles, in seconds.
CLOCK_OFFSET_SECONDS = 10 * 146_097 * DAY


def with_stream_watermark(df: DataFrame, time_col: str, delay: Duration) -> DataFrame:
    """Add ``STREAM_TIME_COLUMN`` (``time_col`` shifted to stream time) and watermark it."""
    shifted_df = df.withColumn(
        STREAM_TIME_COLUMN, shift_time(time_col, CLOCK_OFFSET_SECONDS)
    )
    return shifted_df.withWatermark(STREAM_TIME_COLUMN, interval_text(delay))


def from_stream_time(stream_time: Column | str) -> Column:
    """Convert stream time back to the original timestamp."""
    return shift_time(stream_time, -CLOCK_OFFSET_SECONDS)


def sliding_window(stream_time: str, windows: Windows, shift: int = 0) -> Column:
    """Return the grouping column for ``windows``, offset ``shift`` seconds from the real epoch."""
    start_offset = (CLOCK_OFFSET_SECONDS + shift) % windows.slide
    return window(
        stream_time, *map(interval_text, (windows.length, windows.slide, start_offset))
    )
