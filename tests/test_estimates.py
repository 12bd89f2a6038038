"""Tests that sketch-based jobs stay within their error bounds and report exact row counts."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tests.builders import ORIGIN, sort_nulls_first, rows
from tests.compare import connect_duckdb
from trendlens.plans import sql
from trendlens.plans.devices import (
    approx_weekly_distinct_devices,
    stream_approx_head_count,
)
from trendlens.plans.lateness import approx_arrival_delay_quantiles


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fetch_sorted_rows(data_dir, query):
    with connect_duckdb(data_dir) as connection:
        return sort_nulls_first(connection.sql(query).fetchall())


def assert_close_counts(actual, expected):
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    errors = [
        (abs(approx[-1] - exact[-1]), exact[-1])
        for approx, exact in zip(actual, expected)
    ]
    assert all(error <= max(0.05 * exact, 2) for error, exact in errors)


def test_weekly_distinct_devices_are_within_error_bounds(spark, data_dir):
    exact_sql = f"""
        SELECT nationality, s - {int(ORIGIN.timestamp())}, count(*), count(DISTINCT device_id)
        FROM {sql.explode_windows(sql.OBSERVATIONS, 604800, 86400)} WHERE device_id IS NOT NULL
        GROUP BY nationality, s"""
    result_df = approx_weekly_distinct_devices(spark, data_dir).drop("end_time")
    assert_close_counts(rows(result_df), fetch_sorted_rows(data_dir, exact_sql))


def test_streaming_distinct_devices_are_within_error_bounds(spark, data_dir):
    windows_sql = f"""(
        SELECT s - {int(ORIGIN.timestamp())} AS second, {sql.bounds(3600)},
               count(*) AS observations, count(DISTINCT device_id) AS devices
        FROM {sql.explode_windows(sql.OBSERVATIONS, 3600, 600)} GROUP BY s)"""
    exact_sql = f"SELECT second, observations, devices FROM {sql.filter_closed_windows(windows_sql, sql.OBSERVATIONS)}"
    result_df = stream_approx_head_count(spark, data_dir).drop("end_time")
    assert_close_counts(rows(result_df), fetch_sorted_rows(data_dir, exact_sql))


def test_delay_quantiles_are_within_rank_error_bounds(spark, data_dir):
    daily_delays = fetch_sorted_rows(
        data_dir,
        f"""SELECT received_at::DATE, list(epoch_us(received_at) - epoch_us(event_time))
            FROM {sql.OBSERVATIONS} GROUP BY 1""",
    )
    actual = rows(approx_arrival_delay_quantiles(spark, data_dir))
    for (day, delays_us), (*counts, p50, p95, p99, max_delay) in zip(
        daily_delays, actual, strict=True
    ):
        delays_ms = sorted(value // 1000 for value in delays_us)
        n = len(delays_ms)
        assert counts == [day, n, sum(delay > 300_000 for delay in delays_ms)]
        assert max_delay == delays_ms[-1]
        for quantile, estimate in ((0.5, p50), (0.95, p95), (0.99, p99)):
            min_rank = bisect_left(delays_ms, estimate) + 1
            max_rank = bisect_right(delays_ms, estimate)
            tolerance = 0.002 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n <= max_rank + tolerance
            )
