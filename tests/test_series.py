"""Tests that chunked time series calculations are correct across chunk boundaries."""

from __future__ import annotations

import itertools
import random
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.builders import changes, sort_nulls_first, make_observations_df, rows
from trendlens.functions.durations import DAY, HOUR
from trendlens.functions.windows import Windows
from trendlens.operators.correlation import correlate_hourly_ages
from trendlens.operators.devices import build_attribute_history, compute_device_average
from trendlens.operators.distributions import compute_age_statistics
from trendlens.operators.history import find_outliers, find_rising_streaks
from trendlens.operators.ordered import with_preceding_max, with_row_number
from trendlens.operators.ranking import compute_monthly_standings, top_movers
from trendlens.operators.series import smooth, fit_weekly_trend


def test_row_number_and_preceding_max_carry_across_empty_chunks(spark):
    rng = random.Random(1)
    observations = [
        (time, 1, "A", rng.randrange(time + 1))
        for time in sorted(rng.sample(range(900), 60))
    ]
    numbered_df = with_row_number(
        make_observations_df(spark, observations),
        "n",
        ["nationality"],
        "event_time",
        20,
    )
    result_df = with_preceding_max(
        numbered_df, "record", col("age"), [], "event_time", 35
    )
    ages = [age for *_, age in observations]
    assert rows(result_df, "n", "age", "record") == [
        (index + 1, age, max(ages[:index], default=None))
        for index, age in enumerate(ages)
    ]


@pytest.mark.parametrize("half_life, restart_after", [(60, 600), (2, 40), (1, 5000)])
def test_exponential_smoothing_matches_recurrence_on_long_series(
    spark, half_life, restart_after
):
    rng = random.Random(half_life)
    gaps = rng.choices(
        [10, 20, 40, 300, 600, 610, 3000], [60, 20, 9, 9, 9, 1, 0.2], k=4000
    )
    observations = [
        (time, 1, "A", rng.randrange(-1, 999)) for time in itertools.accumulate(gaps)
    ]
    expected = [observations[0][3]]
    for gap, (*_, age) in zip(gaps[1:], observations[1:]):
        weight = 0.5 ** (gap / half_life) if gap <= restart_after else 0
        expected.append(weight * expected[-1] + (1 - weight) * age)

    result_df = smooth(
        make_observations_df(spark, observations), 10, half_life, restart_after
    )
    smoothed_ages = [
        value for _, value in rows(result_df, "slot_start", "smoothed_age")
    ]
    assert smoothed_ages == pytest.approx(expected, rel=1e-11, abs=1e-11)


def test_rising_streak_spans_midnight_but_leaderboard_streak_resets_monthly(spark):
    changes_df = changes(
        spark, [("A", 31 * DAY + step * 10, 1.0) for step in range(-2, 3)]
    )
    assert rows(find_rising_streaks(changes_df), "first_start", "windows") == [
        (31 * DAY - 20, 5)
    ]
    standings_df = compute_monthly_standings(top_movers(changes_df))
    assert rows(standings_df, "stay_start", "longest_stay") == [
        (31 * DAY - 20, 2),
        (31 * DAY, 3),
    ]


def test_unaligned_window_neither_fills_gap_nor_breaks_streak(spark):
    changes_df = changes(spark, [("A", start, 1.0) for start in (0, 4, 20, 27, 30)])
    assert rows(
        find_rising_streaks(changes_df), "first_start", "last_start", "windows"
    ) == [(20, 30, 2)]


def test_outlier_lookback_spans_chunks_and_days(spark):
    rng = random.Random(2)
    values = [rng.choice([0.1, 0.1, 0.1, rng.gauss(0, 9)]) for _ in range(1300)]
    expected = []
    for index, value in enumerate(values):
        history = values[max(0, index - 4) : index]
        if len(history) >= 3 and len(set(history)) > 1:
            z_score = (value - statistics.fmean(history)) / statistics.stdev(history)
            expected.append((index * 700, len(history), pytest.approx(z_score)))

    changes_df = changes(
        spark, [("A", index * 700, value) for index, value in enumerate(values)]
    )
    scored_df = find_outliers(changes_df, history=4, least_history=3, threshold=0)
    assert rows(scored_df, "start_time", "history", "z_score") == expected


@pytest.mark.parametrize("chunk", [1, 7, DAY])
def test_attribute_history_is_independent_of_chunk_size(spark, chunk):
    rng = random.Random(3)
    observations = [
        (time, 0, rng.choices("AB", [8, 1])[0], 30) for time in range(0, 400, 2)
    ]
    runs = [
        list(run) for _, run in itertools.groupby(observations, key=lambda row: row[2])
    ]
    end_times = [run[0][0] for run in runs[1:]] + [None]
    superseded_rows = [(time, 0, "A", 29) for time, *_ in observations]
    assert rows(
        build_attribute_history(
            make_observations_df(spark, observations * 2 + superseded_rows), chunk
        )
    ) == [
        (0, version, run[0][2], 30, run[0][0], end, len(run))
        for version, (run, end) in enumerate(zip(runs, end_times), 1)
    ]


@pytest.mark.parametrize("length, slide", [(7, 3), (2 * DAY, DAY)])
def test_window_average_uses_latest_age_per_device(spark, length, slide):
    rng = random.Random(8)
    ages = [-(2**31), -1, 0, 30, 31, 2**31 - 1]
    times = [
        rng.randrange(-900, 900) * slide // 3 + rng.choice([0, 0.000001])
        for _ in range(3000)
    ]
    observations = sorted(
        (time, rng.randrange(3), "A", rng.choice(ages)) for time in times
    )
    expected = []
    for start in range(-310 * slide, 310 * slide, slide):
        latest_ages = {
            device: age
            for time, device, _, age in observations
            if start <= time < start + length
        }
        if latest_ages:
            expected.append(
                (start, len(latest_ages), sum(latest_ages.values()) / len(latest_ages))
            )

    result_df = compute_device_average(
        make_observations_df(spark, observations), Windows(length, slide)
    )
    assert rows(result_df, "start_time", "devices", "avg_age") == expected


@pytest.mark.parametrize("tile_keys, tile_hours", [(100, 1000), (3, 7)])
def test_correlations_are_independent_of_tile_size(spark, tile_keys, tile_hours):
    rng = random.Random(4)
    nationalities = ["", "A", "a", "B", "C", "ＸＯＲ", "🏳", "flat", "rare"]
    series = {
        name: {h: rng.randrange(90) for h in rng.sample(range(40), 26)}
        for name in nationalities
    }
    # This series is constant over the hours it shares with A, but varies elsewhere.
    series["flat"] = {hour: 31 if hour in series["A"] else hour for hour in range(40)}
    series["rare"] = {hour: hour for hour in range(11)}
    observations = [
        (hour * HOUR, 1, name, value)
        for name, ages in series.items()
        for hour, age in ages.items()
        for value in (age, 0, 0)
    ]
    expected = []
    for a, b in itertools.combinations(sorted(nationalities), 2):
        shared_hours = sorted(series[a].keys() & series[b].keys())
        x, y = ([series[name][hour] for hour in shared_hours] for name in (a, b))
        if len(shared_hours) >= 12:
            has_variance = len(set(x)) > 1 and len(set(y)) > 1
            correlation = (
                pytest.approx(np.corrcoef(x, y)[0, 1]) if has_variance else None
            )
            expected.append((a, b, len(shared_hours), correlation))

    result_df = correlate_hourly_ages(
        make_observations_df(spark, observations), 12, tile_keys, tile_hours
    )
    assert rows(result_df) == sort_nulls_first(expected)
    assert ("A", "flat", 26, None) in expected


def test_age_statistics_handle_single_constant_and_extreme_values(spark):
    groups = {"one": [7], "equal": [33] * 3, "extreme": [2**31 - 1, 2**31 - 2]}
    observations = [(0, 1, name, age) for name, ages in groups.items() for age in ages]
    result_df = compute_age_statistics(make_observations_df(spark, observations))
    assert rows(
        result_df.select("nationality", "median_age", "stddev_age").distinct()
    ) == [
        ("equal", 33, 0),
        ("extreme", 2**31 - 1.5, pytest.approx(0.5**0.5)),
        ("one", 7, None),
    ]


def test_trend_requires_two_dates_and_has_null_r_squared_for_constant_ages(spark):
    observations = [
        (DAY / 2, 1, "line", 21),
        (2 * DAY, 1, "line", 24),
        (3 * DAY, 1, "line", 999),
    ]
    observations += [
        (0, 1, "flat", 30),
        (DAY, 1, "flat", 30),
        (0, 1, "brief", 5),
        (DAY - 1, 1, "brief", 9),
    ]
    result_df = fit_weekly_trend(make_observations_df(spark, observations))
    assert rows(result_df, "nationality", "slope", "intercept", "r_squared") == [
        ("flat", 0, 30, None),
        ("line", pytest.approx(2), pytest.approx(20), pytest.approx(1)),
    ]
