"""Tests for moving averages, changes and rankings against hand-computed and brute-force results."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tests.awkward import UNIX_EPOCH_OFFSET
from tests.builders import (
    FIVE_MESSAGES,
    changes,
    sort_nulls_first,
    make_messages_df,
    make_observations_df,
    rows,
    table,
)
from trendlens import (
    GROUP_AGE,
    Measure,
    Windows,
    flatten,
    group_memberships,
    moving_average,
    top_movers,
    window_changes,
)
from trendlens.operators.cleaning import clean_observations
from trendlens.operators.deployments import validate_settings, report_rejected_settings
from trendlens.sources.exports import read_report

SHORT_WINDOWS = Windows.of("20 seconds", "10 seconds")


def collect_by_window(df, column):
    values_by_window = defaultdict(dict)
    for start, nationality, value in rows(df, "start_time", "nationality", column):
        values_by_window[start][nationality] = value
    return values_by_window


@pytest.fixture
def five(spark):
    return make_messages_df(spark, FIVE_MESSAGES)


def test_window_start_is_inclusive_and_end_is_exclusive(five):
    assert collect_by_window(
        moving_average(flatten(five), SHORT_WINDOWS), "avg_age"
    ) == {
        -10: {"DE": 10, "FR": 50, "IT": 40, "US": 20},
        0: {"DE": 20, "FR": 50, "IT": 30, "US": 40},
        10: {"DE": 30, "FR": 50, "IT": 20, "US": 50},
        50: {"US": 30},
        60: {"US": 30},
    }


def test_changes_are_not_computed_across_gaps(five):
    assert collect_by_window(
        window_changes(flatten(five), SHORT_WINDOWS), "percentage_increase"
    ) == {
        0: {"DE": 100, "FR": 0, "IT": -25, "US": 100},
        10: {"DE": 50, "FR": 0, "IT": pytest.approx(-100 / 3), "US": 25},
        60: {"US": 0},
    }


def test_longer_offset_skips_intermediate_windows(five):
    changes_df = window_changes(flatten(five), SHORT_WINDOWS, offset="1 minute")
    assert collect_by_window(changes_df, "percentage_increase") == {
        50: {"US": 50},
        60: {"US": -25},
    }


def test_top_movers_breaks_ties_by_nationality(five):
    assert collect_by_window(
        top_movers(window_changes(flatten(five), SHORT_WINDOWS)), "rank"
    ) == {
        0: {"DE": 1, "US": 2, "FR": 3},
        10: {"DE": 1, "US": 2, "FR": 3},
        60: {"US": 1},
    }


def test_group_average_counts_each_group_once_per_nationality(five):
    assert collect_by_window(
        moving_average(group_memberships(five), SHORT_WINDOWS, GROUP_AGE), "avg_age"
    ) == {
        -10: {"DE": 30, "FR": 30, "IT": 30, "US": 30},
        0: {"DE": 35, "FR": 35, "IT": 36, "US": 36},
        10: {"DE": 40, "FR": 40, "IT": 40, "US": 40},
        50: {"US": 30},
        60: {"US": 30},
    }


def test_single_nationality_group_average_matches_participant_average(spark):
    participants = [(1, "A", 20), (2, "A", None), (3, "A", 31)]
    messages_df = make_messages_df(spark, [(1, participants), (9, [(4, "A", 5)])])
    group_avg_df = moving_average(
        group_memberships(messages_df), SHORT_WINDOWS, GROUP_AGE
    )
    participant_avg_df = moving_average(flatten(messages_df), SHORT_WINDOWS)
    assert collect_by_window(group_avg_df, "avg_age") == collect_by_window(
        participant_avg_df, "avg_age"
    )


def test_null_changes_are_kept_and_ranked_last(spark):
    records = [(0, "zero", 0), (10, "zero", 8), (0, "blank", None), (10, "blank", 5)]
    records += [(0, "fall", 50), (10, "fall", 5), (0, None, 1), (10, None, 90)]
    changes_df = window_changes(
        make_observations_df(spark, [(t, 1, n, a) for t, n, a in records]),
        Windows.of(10),
    )
    assert rows(
        top_movers(changes_df), "rank", "nationality", "percentage_increase"
    ) == [
        (1, "fall", -90),
        (2, "blank", None),
        (3, "zero", None),
    ]


def test_coarser_bucket_ranks_across_multiple_windows(spark):
    changes_df = changes(
        spark, [("A", 0, 5.0), ("A", 10, 5.0), ("B", 20, 9.0), ("B", 60, -1.0)]
    )
    assert rows(
        top_movers(changes_df, 2, bucket="1 minute"),
        "start_time",
        "nationality",
        "rank",
    ) == [
        (0, "A", 2),
        (20, "B", 1),
        (60, "B", 1),
    ]


@pytest.mark.parametrize(
    "length, slide, offset",
    [(6, 1, 1), (5, 5, 5), (7, 3, 3), (7, 3, 6), (7, 3, 9), (4, 2, 900)],
)
def test_window_aggregates_match_brute_force_around_unix_epoch(
    spark, length, slide, offset
):
    rng = random.Random(length * offset)
    times = [rng.randrange(-3000, 3000) / 2 for _ in range(1500)]
    records = [(time, rng.choice("AB"), rng.randrange(90)) for time in times]
    ages_by_window = defaultdict(list)
    for time, key, age in records:
        for start in range(int(time) - length - 1, int(time) + 2):
            if start % slide == 0 and start <= time < start + length:
                ages_by_window[key, start + UNIX_EPOCH_OFFSET].append(age)
    means = {
        window: sum(values) / len(values) for window, values in ages_by_window.items()
    }

    renamed_df = make_observations_df(
        spark, [(UNIX_EPOCH_OFFSET + time, 1, key, age) for time, key, age in records]
    ).toDF("ts", "device", "shop", "price", "received")
    windows = Windows(length, slide)
    measure = Measure("price", "shop", "ts")
    averages_df = moving_average(renamed_df, windows, measure)
    assert rows(averages_df, "shop", "start_time", "avg_price") == sort_nulls_first(
        (*window, mean) for window, mean in means.items()
    )
    changes_df = window_changes(renamed_df.repartition(5), windows, measure, offset)
    assert rows(
        changes_df, "shop", "start_time", "prev_avg_price", "avg_price"
    ) == sort_nulls_first(
        (key, start, means[key, start - offset], mean)
        for (key, start), mean in means.items()
        if (key, start - offset) in means
    )


def test_measure_rejects_reserved_column_name_as_key():
    with pytest.raises(ValueError, match="reserved"):
        Measure(key="Block")


def test_cleaning_applies_full_case_mapping_without_unicode_normalization(spark):
    spellings = [
        " straße\n",
        "STRASSE",
        "ﬁ",
        "é",
        "e\N{COMBINING ACUTE ACCENT}",
        " \t",
        None,
    ]
    records = [(0, None, name, 30) for name in spellings] + [
        (0, 1, "A", 121),
        (0, 1, "A", -1),
    ]
    assert rows(
        clean_observations(make_observations_df(spark, records)), "nationality"
    ) == [
        ("E\N{COMBINING ACUTE ACCENT}",),
        ("FI",),
        ("STRASSE",),
        ("É",),
    ]


def test_rejected_settings_are_reported_with_reasons(spark, tmp_path):
    settings_df = table(
        spark,
        "run_settings",
        [
            (1, "1 hour", "1 hour", "0 seconds", "console"),
            (2, "1 month", "1 day", "1 hour", "parquet"),
            (3, "1 hour", None, "1 hour", "parquet"),
            (4, "1 hour", "1 hour", "300", "parquet"),
            (5, "1 hour", "0 hours", "1 hour", "parquet"),
            (6, "1 hour", "2 hours", "1 hour", "parquet"),
            (7, "1 hour", "1 hour", "1 hour", None),
        ],
    )
    validated_df = validate_settings(settings_df)
    path = report_rejected_settings(validated_df, str(tmp_path))
    report_df = read_report(spark, path, validated_df.drop("length", "slide").schema)
    assert rows(report_df, "setting_id", "reason") == [
        (2, "the window is not a duration"),
        (3, "the slide is not a duration"),
        (4, "the watermark is not a duration"),
        (5, "the slide is zero"),
        (6, "the slide is longer than the window"),
        (7, "the output format is not parquet or console"),
    ]
    assert (
        report_rejected_settings(validated_df.filter("setting_id = 1"), str(tmp_path))
        is None
    )
