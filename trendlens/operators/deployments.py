"""Validate deployment settings and compute the change table for each deployment."""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from trendlens.functions.durations import duration_seconds, is_duration
from trendlens.functions.times import floor_to
from trendlens.functions.windows import WindowGrid, Windows
from trendlens.operators.averages import to_change_table
from trendlens.operators.cleaning import drop_null_rows
from trendlens.operators.totals import (
    AGE,
    TOTAL_COLUMNS,
    aggregate_measure_by_pane,
    compute_paired_totals,
)
from trendlens.settings import OUTPUT_FORMATS
from trendlens.sources import schemas
from trendlens.sources.exports import export_report
from trendlens.sources.tables import create_empty_table

logger = logging.getLogger(__name__)

_WINDOW_SPEC_COLUMNS = ["length", "slide"]


def validate_settings(settings: DataFrame) -> DataFrame:
    """Add the window ``length`` and ``slide`` in seconds, and a rejection ``reason`` if invalid."""
    length, slide = col("length"), col("slide")
    is_supported_format = coalesce(
        col("output_format").isin(*OUTPUT_FORMATS), lit(False)
    )
    rejection_reason = (
        when(~is_duration(col("window_duration")), "the window is not a duration")
        .when(~is_duration(col("slide_duration")), "the slide is not a duration")
        .when(
            ~is_duration(col("watermark_duration")), "the watermark is not a duration"
        )
        .when(
            length.isNull() | slide.isNull(),
            "the window's bounds would not fit a timestamp",
        )
        .when(slide == 0, "the slide is zero")
        .when(slide > length, "the slide is longer than the window")
        .when(
            ~is_supported_format,
            f"the output format is not {' or '.join(OUTPUT_FORMATS)}",
        )
    )
    return settings.withColumns(
        {
            "length": duration_seconds(col("window_duration")),
            "slide": duration_seconds(col("slide_duration")),
        }
    ).withColumn("reason", rejection_reason)


def report_rejected_settings(
    validated_settings: DataFrame, results_dir: str
) -> str | None:
    """Export any rejected settings with their reasons, then log and return the report path."""
    rejected_settings = validated_settings.filter(col("reason").isNotNull()).drop(
        "length", "slide"
    )
    if rejected_settings.isEmpty():
        return None
    path = export_report(rejected_settings, results_dir, "refused_settings")
    logger.warning("Some settings were refused; the reasons are in %s", path)
    return path


def compute_changes_by_setting(
    observations: DataFrame, validated_settings: DataFrame
) -> DataFrame:
    """Build the change table for every valid deployment, identified by ``setting_id``.

    Observations are scanned once and aggregated into panes fine-grained enough for all windows.
    The window spec (length and slide) then acts as a grouping key, so deployments with the same
    spec share one computation.
    """
    valid_settings = validated_settings.filter(col("reason").isNull()).select(
        "setting_id", *_WINDOW_SPEC_COLUMNS
    )
    # The distinct specs are configuration, not data, so collect them and use them as plan literals.
    window_specs = [
        Windows(*row)
        for row in valid_settings.select(*_WINDOW_SPEC_COLUMNS).distinct().collect()
    ]
    if not window_specs:
        return create_empty_table(
            observations.sparkSession, f"setting_id bigint, {schemas.CHANGES_SCHEMA}"
        )

    base_pane_seconds = math.gcd(*(windows.pane for windows in window_specs))
    keys = [*_WINDOW_SPEC_COLUMNS, "nationality"]
    grid = WindowGrid(col("length"), col("slide"))
    panes = (
        aggregate_measure_by_pane(
            drop_null_rows(observations, "nationality"), base_pane_seconds
        )
        .select("*", inline(array(*map(_windows_to_struct, window_specs))))
        .groupBy(*keys, floor_to(col("pane"), col("pane_length")).alias("pane"))
        .agg(*(F.sum(name).alias(name) for name in TOTAL_COLUMNS))
    )
    paired_totals = compute_paired_totals(panes, grid, keys, grid.slide).join(
        valid_settings, _WINDOW_SPEC_COLUMNS
    )
    changes = to_change_table(paired_totals, grid, AGE, grid.slide, "setting_id")
    return changes.select("setting_id", *changes.columns[:-1])


def _windows_to_struct(windows: Windows) -> Column:
    durations = {
        "length": windows.length,
        "slide": windows.slide,
        "pane_length": windows.pane,
    }
    return struct(
        *(lit(value).cast("bigint").alias(name) for name, value in durations.items())
    )
