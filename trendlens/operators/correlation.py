"""Pairwise correlation between the hourly age series of nationalities.

A self-join on the hour would produce one row per pair per hour. Instead, the nationality-by-hour
matrix is partitioned into tiles of bounded size. Each task computes the co-moments of two tiles
covering the same hours using array operations, producing one row per pair per span of hours.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
)

from trendlens.functions.durations import HOUR
from trendlens.functions.times import floor_to
from trendlens.operators.cleaning import drop_null_rows
from trendlens.operators.totals import mean, aggregate_measure_by_pane
from trendlens.sources.scratch import materialize

_PAIR_KEYS = ("nationality_a", "nationality_b")
_MOMENTS_SCHEMA = (
    "nationality_a string, nationality_b string, hours bigint, mean_a double, mean_b double, "
    "moment_aa double, moment_bb double, moment_ab double"
)


def correlate_hourly_ages(
    observations: DataFrame,
    min_hours: int = 12,
    tile_keys: int = 128,
    tile_hours: int = 2048,
) -> DataFrame:
    """Correlate each pair of nationalities with at least ``min_hours`` overlapping hours.

    Only overlapping hours are used. The correlation is null if either series is constant over them.
    """
    span = floor_to(col("pane"), tile_hours * HOUR)
    series_chunks = materialize(
        aggregate_measure_by_pane(
            drop_null_rows(observations, "nationality", "age"), HOUR
        )
        .groupBy("nationality", span.alias("span"))
        .agg(collect_list(struct("pane", mean().alias("age"))).alias("points"))
        .withColumn(
            "hours", F.sum(size("points")).over(Window.partitionBy("nationality"))
        )
        .filter(col("hours") >= min_hours)
        .drop("hours")
    )
    num_keys = series_chunks.select(approx_count_distinct("nationality")).first()[0]
    moments = _compute_tile_moments(
        series_chunks, max(1, math.ceil(num_keys / tile_keys))
    )
    return _merge_span_moments(moments).filter(col("hours") >= min_hours)


def _compute_tile_moments(series_chunks: DataFrame, num_tiles: int) -> DataFrame:
    """Return each pair's means and centred co-moments over its overlapping hours in each span."""

    # Nested so that it is serialized by value and executors do not need this package installed.
    def compute_moments(table: pa.Table) -> pa.Table:
        table = table.sort_by("nationality")
        points = table["points"].combine_chunks()
        hours, hour_indices = np.unique(
            points.flatten().field("pane"), return_inverse=True
        )
        ages = np.full((len(table), len(hours)), np.nan)
        ages[points.value_parent_indices(), hour_indices] = points.flatten().field(
            "age"
        )
        tile_ids = table["tile"].to_numpy()
        partner_ids = table["partner"].to_numpy()

        def mean_centre(
            values: np.ndarray, mask: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            # Subtract the minimum first so that a constant series becomes exactly zero.
            minimum = np.where(mask, values, np.inf).min(axis=1, keepdims=True)
            shifted = np.where(mask, values - minimum, 0.0)
            shifted_mean = shifted.sum(axis=1, keepdims=True) / mask.sum(
                axis=1, keepdims=True
            )
            return (minimum + shifted_mean)[:, 0], np.where(
                mask, shifted - shifted_mean, 0.0
            )

        results = []
        for i, series in enumerate(ages):
            is_observed = ~np.isnan(series)
            other_indices = i + 1 + np.flatnonzero(tile_ids[i + 1 :] == partner_ids[i])
            other_ages = ages[np.ix_(other_indices, is_observed)]
            has_overlap = ~np.isnan(other_ages).all(axis=1)
            other_indices = other_indices[has_overlap]
            other_ages = other_ages[has_overlap]
            overlap = ~np.isnan(other_ages)
            (mean_a, da), (mean_b, db) = mean_centre(
                series[is_observed], overlap
            ), mean_centre(other_ages, overlap)
            co_moments = [
                product.sum(axis=1) for product in (da * da, db * db, da * db)
            ]
            results.append(
                (
                    np.full_like(other_indices, i),
                    other_indices,
                    overlap.sum(axis=1),
                    mean_a,
                    mean_b,
                    *co_moments,
                )
            )
        indices_a, indices_b, *stats = (
            np.concatenate(parts) for parts in zip(*results)
        )
        nationalities = table["nationality"]
        return pa.table(
            [nationalities.take(indices_a), nationalities.take(indices_b), *stats],
            names=[field.split()[0] for field in _MOMENTS_SCHEMA.split(",")],
        )

    return (
        series_chunks.withColumn("tile", pmod(F.hash("nationality"), lit(num_tiles)))
        .withColumn("partner", explode(sequence(lit(0), lit(num_tiles - 1))))
        .withColumns(
            {"row": least("tile", "partner"), "column": greatest("tile", "partner")}
        )
        .groupBy("span", "row", "column")
        .applyInArrow(compute_moments, _MOMENTS_SCHEMA)
    )


def _merge_span_moments(moments: DataFrame) -> DataFrame:
    """Compute each pair's correlation by combining within-span and between-span co-moments."""
    hours = col("hours")
    shifted_means = {
        side: col(f"mean_{side}")
        - F.min(f"mean_{side}").over(Window.partitionBy(*_PAIR_KEYS))
        for side in "ab"
    }

    def merge_moment(x: str, y: str) -> Column:
        sum_of_products = F.sum(hours * col(x) * col(y))
        mean_correction = F.sum(hours * col(x)) * F.sum(hours * col(y)) / F.sum(hours)
        return F.sum(f"moment_{x}{y}") + sum_of_products - mean_correction

    correlation = try_divide(
        merge_moment("a", "b"), sqrt(merge_moment("a", "a") * merge_moment("b", "b"))
    )
    return (
        moments.withColumns(shifted_means)
        .groupBy(*_PAIR_KEYS)
        .agg(F.sum(hours).alias("hours"), correlation.alias("correlation"))
    )
