"""End-to-end tests for Tracker: streaming, restarts, late data, backfills and reports."""

from __future__ import annotations

import time
from dataclasses import replace
from pathlib import Path

import pytest

from tests.builders import (
    FIVE_MESSAGES,
    WATERMARK_ADVANCE_MESSAGE,
    timestamp_at,
    make_messages_df,
    read_report_rows,
    rows,
)
from trendlens import Settings, Tracker
from trendlens.functions.durations import DAY
from trendlens.sources.folders import publishing
from trendlens.sources.message_files import land_messages
from trendlens.streaming import console
from trendlens.streaming.progress import BatchProgressLog
from trendlens.tracker import CheckpointMismatchError


@pytest.fixture
def settings(tmp_path):
    return Settings.under(str(tmp_path), window="20 seconds", delay="10 seconds")


def land_records(tracker, records):
    land_messages(
        make_messages_df(tracker.spark, records).coalesce(1), tracker.settings.input_dir
    )


def process_records(tracker, records):
    land_records(tracker, records)
    return tracker.job().catch_up()


def process_records_with_log(tracker, records):
    with BatchProgressLog(tracker.spark) as log:
        return log.table(process_records(tracker, records))


def collect_increases(tracker, nationality):
    changes_df = tracker.changes().filter(f"nationality = '{nationality}'")
    return rows(changes_df, "start_time", "percentage_increase")


@pytest.mark.parametrize(
    "mistake",
    [
        {"output_format": "csv"},
        {"slide": "2 minutes"},
        {"delay": "soon"},
        {"offset": "15 seconds"},
    ],
)
def test_invalid_settings_raise_on_construction(settings, mistake):
    with pytest.raises(ValueError):
        replace(settings, **mistake)


def test_late_row_counts_only_in_open_windows(spark, settings):
    tracker = Tracker(spark, settings)
    process_records(tracker, FIVE_MESSAGES[:4])
    process_records(tracker, [(22, [(10, "JP", 70)])])
    process_records(tracker, [(3, [(11, "US", 80)])])
    assert tracker.changes().isEmpty()

    progress_df = process_records_with_log(tracker, [WATERMARK_ADVANCE_MESSAGE])
    assert tracker.changes().count() == 9
    assert collect_increases(tracker, "US") == [(0, 150), (10, 0)]
    assert collect_increases(tracker, "DE") == [(0, 100), (10, 50)]
    assert collect_increases(tracker, "JP") == [(20, 0)]
    # Only the last message's two open windows remain in the state store.
    assert rows(progress_df, "batch_id", "rows_in_state")[-1][1] == 2


def test_restart_does_not_reprocess_input_or_rewrite_output(spark, settings):
    tracker = Tracker(spark, settings)
    process_records(tracker, FIVE_MESSAGES)
    contents_by_file = {
        file: file.read_bytes() for file in Path(settings.output_dir).rglob("*.parquet")
    }
    assert contents_by_file and tracker.changes().count() == 8

    resumed_query = process_records(
        Tracker(spark, settings), [WATERMARK_ADVANCE_MESSAGE]
    )
    assert sum(progress.numInputRows for progress in resumed_query.recentProgress) == 1
    assert all(
        file.read_bytes() == content for file, content in contents_by_file.items()
    )
    assert collect_increases(tracker, "US") == [(0, 100), (10, 25), (60, 0)]


@pytest.mark.parametrize("whole_groups", [False, True])
@pytest.mark.parametrize("offset", [None, "1 minute"])
def test_any_member_advances_watermark_but_empty_message_does_not(
    spark, settings, whole_groups, offset
):
    tracker = Tracker(
        spark, replace(settings, whole_groups=whole_groups, offset=offset)
    )
    process_records(
        tracker, [(1, [(1, "A", 10)]), (65, [(1, "A", 20)]), (900, []), (900, None)]
    )
    assert 60 not in dict(collect_increases(tracker, "A"))
    process_records(tracker, [(900, [None])])
    assert 60 in dict(collect_increases(tracker, "A"))


@pytest.mark.parametrize(
    "shape",
    [
        {"window": 10},
        {"window": 25},
        {"window": 25, "offset": 20},
        {"offset": 60, "whole_groups": True},
    ],
)
def test_streaming_changes_match_backfill_for_on_time_data(
    spark, settings, tmp_path, shape
):
    tracker = Tracker(spark, replace(settings, **shape))
    process_records(tracker, [*FIVE_MESSAGES[:4], (36, [(1, "US", 33)])])
    process_records(tracker, [FIVE_MESSAGES[4], WATERMARK_ADVANCE_MESSAGE])
    backfill_df = tracker.backfill(str(tmp_path / "backfill")).filter(
        "nationality != 'ZZ'"
    )
    assert rows(tracker.changes()) == rows(backfill_df) != []


def test_unpublished_staging_files_are_ignored(spark, settings, tmp_path):
    tracker = Tracker(spark, settings)
    with pytest.raises(RuntimeError), publishing(
        spark, settings.input_dir, "batch=1"
    ) as staging_dir:
        land_messages(
            make_messages_df(spark, [(1, [(1, "unfinished", 20)])]), staging_dir
        )
        raise RuntimeError("made-up crash")
    process_records(tracker, [*FIVE_MESSAGES, WATERMARK_ADVANCE_MESSAGE])
    assert tracker.changes().count() == 9
    assert tracker.backfill(str(tmp_path / "backfill")).count() == 10


def test_backfill_overwrites_previous_output(spark, settings, tmp_path):
    tracker = Tracker(spark, settings)
    output_path = str(tmp_path / "backfill")
    land_records(tracker, FIVE_MESSAGES[:4])
    initial_rows = rows(tracker.backfill(output_path))
    assert rows(tracker.backfill(output_path)) == initial_rows
    land_records(tracker, FIVE_MESSAGES[4:])
    assert (len(initial_rows), tracker.backfill(output_path).count()) == (8, 9)


def test_both_reports_reflect_streaming_output(spark, settings, session_option):
    tracker = Tracker(spark, settings)
    assert tracker.moving_average_report().path is None
    process_records(tracker, [*FIVE_MESSAGES, WATERMARK_ADVANCE_MESSAGE])
    session_option("spark.sql.adaptive.coalescePartitions.enabled", "false")

    moving_average_rows = read_report_rows(tracker.moving_average_report().path)
    assert [
        row["nationality"] for row in moving_average_rows
    ] == "DE FR IT US DE FR IT US US".split()
    top_rows = read_report_rows(tracker.top_nationalities_report(size=1).path)
    assert sorted(row["nationality"] for row in top_rows) == ["DE", "DE", "US"]


def test_running_tracker_processes_new_files(spark, settings):
    tracker = Tracker(spark, settings)
    query = tracker.job().start()
    try:
        land_records(tracker, [*FIVE_MESSAGES, WATERMARK_ADVANCE_MESSAGE])
        deadline = time.monotonic() + 120
        while tracker.changes().count() < 9 and time.monotonic() < deadline:
            time.sleep(0.3)
        assert query.isActive
    finally:
        query.stop()
    assert tracker.changes().count() == 9


def test_console_sink_prints_untruncated_values_and_writes_no_table(
    spark, settings, capsys
):
    tracker = Tracker(spark, replace(settings, output_format="console"))
    long_name = "a rather long made-up nationality " * 3
    progress_df = process_records_with_log(
        tracker, [(1, [(1, long_name, 20)]), WATERMARK_ADVANCE_MESSAGE]
    )
    assert long_name in capsys.readouterr().out
    assert not Path(settings.output_dir).exists()
    assert rows(progress_df, "batch_id", "rows_read", "rows_emitted", "watermark") == [
        (0, 2, 0, None),
        (1, 0, 1, 590),
    ]

    parquet_tracker = Tracker(spark, settings)
    parquet_tracker.job().catch_up()
    assert parquet_tracker.changes().count() == 1


def test_console_sink_prints_each_row_of_large_batch_once(
    spark, settings, capsys, monkeypatch
):
    monkeypatch.setattr(console, "PAGE_ROWS", 40)
    monkeypatch.setattr(console, "PAGES_PER_FETCH", 3)
    names = [f"N{i}" for i in range(700)]
    tracker = Tracker(spark, replace(settings, output_format="console"))
    process_records(
        tracker,
        [
            (1, [(1, name, 20) for name in [*names, "two\nlines"]]),
            WATERMARK_ADVANCE_MESSAGE,
        ],
    )
    printed_rows = [
        line.split(" | ")
        for line in capsys.readouterr().out.splitlines()
        if "20.0" in line
    ]
    assert sorted(cells[0] for cells in printed_rows) == sorted([*names, r"two\nlines"])
    assert {len(cells) for cells in printed_rows} == {8}


def test_progress_log_retains_batches_beyond_recent_progress_limit(
    spark, settings, session_option
):
    session_option("spark.sql.streaming.numRecentProgressUpdates", "2")
    tracker = Tracker(spark, settings)
    for message in FIVE_MESSAGES[:4]:
        land_records(tracker, [message])
    with BatchProgressLog(spark) as log:
        progress_df = log.table(tracker.job(max_files=1).catch_up())
    assert rows(progress_df, "batch_id", "rows_read")[:4] == [
        (batch_id, 1) for batch_id in range(4)
    ]


def test_time_range_report_prunes_day_partitions(spark, settings):
    tracker = Tracker(spark, settings)
    process_records(tracker, [(day * DAY + 15, [(1, "A", 20)]) for day in range(4)])
    for day in ("2024-01-01", "2024-01-03"):
        (file,) = Path(settings.output_dir, f"day={day}").glob("*.parquet")
        file.write_bytes(b"made-up damage")
    report = tracker.moving_average_report(
        tracker.changes(timestamp_at(DAY), timestamp_at(2 * DAY))
    )
    assert rows(report.rows, "start_time") == [(DAY + 10,)]
    assert tracker.changes(timestamp_at(DAY), timestamp_at(DAY + 10)).isEmpty()
    with pytest.raises(ValueError, match="time zone"):
        tracker.changes(timestamp_at(DAY).replace(tzinfo=None))


def test_backfill_includes_archived_messages(spark, settings, tmp_path):
    tracker = Tracker(spark, settings)
    land_records(tracker, FIVE_MESSAGES[:4])
    assert tracker.archive_input() == 0
    assert tracker.archive_input(older_than=0) == 4
    land_records(tracker, FIVE_MESSAGES[4:])
    assert tracker.backfill(str(tmp_path / "backfill")).count() == 9


def test_resuming_checkpoint_with_different_windows_raises(spark, settings):
    Tracker(spark, settings).job()
    Tracker(spark, replace(settings, delay="1 hour")).job()
    with pytest.raises(CheckpointMismatchError, match="window 20 s"):
        Tracker(spark, replace(settings, window="30 seconds")).job()


def test_new_checkpoint_with_existing_output_raises(spark, settings, tmp_path):
    process_records(Tracker(spark, settings), FIVE_MESSAGES)
    with pytest.raises(CheckpointMismatchError, match="not empty"):
        Tracker(spark, replace(settings, checkpoint_dir=str(tmp_path / "new"))).job()
