"""Job tests on small inputs with hand-computed expected results."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    make_arrow_table,
    timestamp_at,
    make_change_row,
    rows,
    time_text,
)
from trendlens.functions.durations import DAY, HOUR
from trendlens.plans.catalog import JOBS

FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given tables and runs a job on them."""

    def write_and_run(job_name, **tables):
        for name, records in tables.items():
            pq.write_table(
                make_arrow_table(name, records), tmp_path / f"{name}.parquet"
            )
        return JOBS[job_name].run(spark, str(tmp_path))

    return write_and_run


def make_observation_rows(*records):
    """Build observation rows from ``(time, nationality, age[, device])`` tuples."""
    return [
        (timestamp_at(time), *(device or [1]), name, age, timestamp_at(0))
        for time, name, age, *device in records
    ]


def make_message_rows(*records):
    """Build message rows from ``(received, time or text, members)`` tuples."""
    return [
        (
            index,
            timestamp_at(received),
            time_text(time) if isinstance(time, int) else time,
            members,
        )
        for index, (received, time, members) in enumerate(records)
    ]


def make_change_rows(*records):
    return [make_change_row(*record) for record in records]


def test_totals_roll_up_by_time_grain_and_nationality(run):
    observations = make_observation_rows(
        (0, "A", 10), (61, "A", 30), (61, None, None), (None, "A", 99)
    )
    assert rows(run("roll_up_age_totals", observations=observations)) == [
        *(
            row
            for grain in ("day", "hour")
            for row in [
                (grain, 0, False, None, 1, 0, 0, None),
                (grain, 0, False, "A", 2, 2, 40, 20),
                (grain, 0, True, None, 3, 2, 40, 20),
            ]
        ),
        ("minute", 0, False, "A", 1, 1, 10, 10),
        ("minute", 0, True, None, 1, 1, 10, 10),
        ("minute", 60, False, None, 1, 0, 0, None),
        ("minute", 60, False, "A", 1, 1, 30, 30),
        ("minute", 60, True, None, 2, 1, 30, 30),
    ]


def test_computes_changes_for_each_valid_setting_regardless_of_watermark_length(run):
    settings = [
        (1, "20 seconds", "10 seconds", "600000 weeks", "parquet"),
        (2, "10 SECONDS", "10 second", "9" * 30 + " days", "console"),
        (3, "10 seconds", "20 seconds", "1 hour", "parquet"),
        (4, "10 seconds", "10 seconds", "soon", "parquet"),
    ]
    observations = make_observation_rows((5, "A", 20), (15, "A", 40))
    result = run(
        "changes_for_each_setting", run_settings=settings, observations=observations
    )
    assert rows(result, "setting_id", "start_time", "prev_avg_age", "avg_age") == [
        (1, 0, 20, 30),
        (1, 10, 30, 40),
        (2, 10, 20, 40),
    ]


def test_ranks_nations_by_weekly_value_increase(run):
    events = [(0, 1, 1.0), (DAY, 1, 3.0), (0, 2, 2.0), (DAY, 2, 0.996), (DAY, 9, 50.0)]
    result = run(
        "nation_value_top_movers",
        events=[
            (timestamp_at(time).replace(tzinfo=None), *rest) for time, *rest in events
        ],
        customer=[(1, 0), (2, 1)],
        nation=[(0, "EAST"), (1, "WEST")],
    )
    assert [row[2:] for row in rows(result) if row[0] == -5 * DAY] == [
        (1, "EAST", 100, 200, 100),
        (2, "WEST", 200, 150, -25),
    ]


def test_top_movers_require_five_devices_in_both_windows(run):
    five_devices = [(0, "A", 10, device) for device in range(5)]
    four_devices = [(0, "B", 10, device) for device in (1, 2, 3, 4, 4, None)]
    observations = make_observation_rows(
        *five_devices, *four_devices, (HOUR - 1, "A", 70, 9), (HOUR - 1, "B", 99, 9)
    )
    result = run("well_supported_top_movers", observations=observations)
    assert rows(
        result, "start_time", "nationality", "devices", "percentage_increase"
    ) == [
        *((start, "A", 5, 0) for start in (-2400, -1800, -1200, -600)),
        (0, "A", 6, 100),
    ]


def test_frequent_device_threshold_is_one_thousandth_of_rows_with_a_device_id(run):
    devices = [0] * 2996 + [7] * 3 + [8] + [None] * 500
    result = run(
        "frequent_devices",
        observations=make_observation_rows(*((0, "A", 1, d) for d in devices)),
    )
    assert rows(result) == [(0, 2996), (7, 3)]


def test_age_quantiles_include_duplicate_values(run):
    ages = [1] * 20 + [30] * 60 + [80] * 19 + [999, None]
    result = run(
        "approx_age_quantiles",
        observations=make_observation_rows(*((0, None, age) for age in ages)),
    )
    assert rows(result, "start_time", "ages", "p10", "p50", "p90") == [
        (day * DAY, 100, 1, 30, 80) for day in range(-6, 1)
    ]


def test_averages_members_companions_and_groups_separately(run):
    family = [(1, "A", 10), (2, "A", 20), (3, "B", 60), (4, None, 30)]
    single = [(5, "A", 30)]
    messages = make_message_rows((0, 0, family), (0, 9, single), (0, "never", single))
    assert rows(run("member_versus_group_average", messages=messages)) == [
        (FIRST, "A", 2, 20, 45, 30),
        (FIRST, "B", 1, 60, 20, 30),
    ]


def test_group_composition_aggregates_by_non_null_member_count(run):
    mixed = [(1, "A", 10), None, (2, "B", 40)]
    homogeneous = [(3, "A", 70), (4, None, None)]
    messages = make_message_rows(
        (0, 0, mixed), (0, 1, homogeneous), (0, 2, None), (0, 3, [None])
    )
    assert rows(run("group_composition_by_day", messages=messages)) == [
        (FIRST, 0, 2, 0, None, None),
        (FIRST, 2, 2, 1, 40, 30),
    ]


def test_counts_data_quality_issues_by_arrival_date(run):
    members = [(1, "", 121), (1, None, -1), (None, "A", 120), None]
    messages = make_message_rows(
        (DAY, 0, members), (DAY, "2024-02-30 10:00:00", []), (0, None, None)
    )
    assert rows(run("message_quality_by_day", messages=messages)) == [
        (FIRST, 1, 1, 1, 0, 0, 0, 0, 0, 0),
        (SECOND, 2, 1, 1, 1, 4, 2, 2, 1, 2),
    ]


def test_returns_latest_change_even_if_null(run):
    changes = make_change_rows(
        ("A", 0, 1.0), ("A", 0, 1.0), ("A", 20, None, 40.0, None), ("B", 90, 2.0)
    )
    assert rows(run("latest_change_per_nationality", stored_changes=changes)) == [
        ("A", 20, 80, None, None, 70, 2),
        ("B", 90, 150, 41, 2, 0, 1),
    ]


def test_tied_risers_share_a_rank_and_leave_a_gap(run):
    increases = zip("AABCDEFGH", [9.0, 9.0, 5.0, 5.0, 5.0, 1.0, -2.0, 0.0, None])
    changes = make_change_rows(*((name, 0, increase) for name, increase in increases))
    result = run("top_risers_and_fallers", stored_changes=changes)
    assert rows(result, "nationality", "direction", "rank") == [
        ("A", "up", 1),
        *((name, "up", 2) for name in "BCD"),
        ("F", "down", 1),
    ]


def test_classifies_all_rank_change_types(run):
    leaderboards = {0: "ABC", 10: "BAD", 20: "B"}
    changes = make_change_rows(
        *(
            (name, start, -rank)
            for start in leaderboards
            for rank, name in enumerate(leaderboards[start])
        )
    )
    result = run("leaderboard_rank_moves", stored_changes=changes * 2)
    assert rows(result)[3:] == [
        (10, "A", 1, 2, "down"),
        (10, "B", 2, 1, "up"),
        (10, "C", 3, None, "left"),
        (10, "D", None, 3, "entered"),
        (20, "A", 2, None, "left"),
        (20, "B", 1, 1, "same"),
        (20, "D", 3, None, "left"),
    ]


def test_gap_requires_an_empty_window(run):
    observations = make_observation_rows(
        (0, "A", 20), (70, "A", 30), (0, "B", 20), (69, "B", 30)
    )
    assert rows(run("nationality_gaps", observations=observations)) == [
        ("A", 0, 20, 1, 20, 30, 50)
    ]


def test_baseline_age_aggregates_same_hour_over_previous_seven_days(run):
    history = [(0, "A", 99), (DAY, "A", 10), (DAY, "A", 10), (2 * DAY, "A", 40)]
    observations = make_observation_rows(
        *history, (2 * DAY + HOUR, "A", 99), (8 * DAY, "A", 30)
    )
    actual = rows(run("change_against_usual", observations=observations))
    assert (actual[0], actual[-1]) == (
        ("A", 0, 99, 0, None, None),
        ("A", 8 * DAY, 30, 2, 20, 50),
    )


def test_classifies_share_changes_as_appeared_stayed_or_vanished(run):
    observations = make_observation_rows((0, "A", None), *[(600, "B", 1)] * 3)
    actual = rows(
        run("nationality_share_change", observations=observations).drop("end_time")
    )
    assert [row for row in actual if row[1] in (-2400, 600, 1200)] == [
        ("A", -2400, 1, 1, 1, 0.25, "stayed"),
        ("A", 600, 1, 0, 0.25, 0, "vanished"),
        ("B", -2400, 0, 3, 0, 0.75, "appeared"),
        ("B", 600, 3, 3, 0.75, 1, "stayed"),
        ("B", 1200, 3, 0, 1, None, "vanished"),
    ]


def test_age_and_mix_effects_sum_to_overall_change(run):
    today = [(DAY, "A", 24), *[(DAY, "B", 40)] * 3]
    observations = make_observation_rows((0, "A", 20), (0, "B", 40), *today)
    assert rows(run("overall_change_attribution", observations=observations)) == [
        (SECOND, "A", 0.5, 0.25, 1, 2.5),
        (SECOND, "B", 0.5, 0.75, 0, 2.5),
    ]


def test_live_tracker_drops_and_counts_records_arriving_a_day_late(run, caplog):
    messages = make_message_rows(
        (5, 5, [(1, "A", 20)]),
        (HOUR, HOUR, [(2, "B", 30)]),
        (DAY, 6, [(3, "A", 80)]),
        (DAY, HOUR, [(4, "B", 50)]),
        (DAY, DAY, [(5, "C", 1)]),
    )
    result = run("stream_age_changes_live", messages=messages)
    assert rows(result, "nationality", "avg_age") == [("A", 20)] * 5 + [("B", 40)] * 5
    assert "dropped 6 late" in caplog.text
