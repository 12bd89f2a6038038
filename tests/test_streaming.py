"""Tests for streams with custom sinks: ingestion, deduplication, upserts, visits and crash recovery."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from tests.awkward import UNIX_EPOCH_OFFSET
from tests.builders import (
    FIVE_MESSAGES,
    WATERMARK_ADVANCE_MESSAGE,
    make_arrow_table,
    timestamp_at,
    changes,
    count_landed_lines,
    make_messages_df,
    make_observations_df,
    payloads,
    rows,
)
from trendlens import (
    Measure,
    Windows,
    closed_averages,
    closed_changes,
    flatten,
    leaderboard,
    moving_average,
    window_changes,
)
from trendlens.functions.durations import DAY, HOUR
from trendlens.sources import folders, schemas
from trendlens.sources.tables import append_once, read_committed, stream_files
from trendlens.streaming import devices, ingest, leaderboards, replay, resends
from trendlens.streaming.fan_out import TrendTables, fan_out
from trendlens.streaming.revisions import REVISIONS_SCHEMA, append_revisions
from trendlens.streaming.windows import closed_averages_with_changes


@pytest.fixture
def crash_after_publishing(monkeypatch):
    """Make the n-th write fail after its output is published but before its batch commits."""

    def inject_crash(write_number):
        original_move = folders.move_folder
        published_paths = []

        def move_then_crash(spark, source, target):
            original_move(spark, source, target)
            if "_staging" in source:
                published_paths.append(target)
                if len(published_paths) == write_number:
                    raise RuntimeError("made-up crash")

        monkeypatch.setattr(folders, "move_folder", move_then_crash)

    return inject_crash


def replay_with_crash(feed, job):
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        feed.play_with_restarts(job)
    job.catch_up()
    feed.play_with_restarts(job)


def test_land_stream_writes_lines_exactly_once_after_crash(
    spark, tmp_path, crash_after_publishing
):
    payloads_df = payloads(spark, ['{"a":1}', "{", '{"a":1}', '{"b":2}'])
    feed = replay.Replay(replay.split_by_time_slices(payloads_df, 2))
    input_dir = tmp_path / "input"
    intake_path = str(tmp_path / "intake")
    crash_after_publishing(1)
    replay_with_crash(
        feed,
        ingest.land_stream(
            feed.stream(), str(input_dir), intake_path, str(tmp_path / "checkpoint")
        ),
    )
    assert count_landed_lines(input_dir) == {'{"a":1}': 2, '{"b":2}': 1}
    assert rows(ingest.read_intake(spark, intake_path)) == [(0, 4, 3, 1)]
    assert rows(spark.read.parquet(f"{intake_path}/rejected"), "body", "reason") == [
        ("{", "malformed")
    ]


def test_two_ingest_streams_can_share_landing_directory(spark, tmp_path):
    for name in "ab":
        feed = replay.Replay(replay.split_by_week(payloads(spark, [f'{{"{name}":1}}'])))
        job_dir = tmp_path / name
        feed.play(
            ingest.land_stream(
                feed.stream(),
                str(tmp_path / "input"),
                f"{job_dir}/intake",
                f"{job_dir}/checkpoint",
            )
        )
    assert count_landed_lines(tmp_path / "input") == {'{"a":1}': 1, '{"b":1}': 1}


@pytest.mark.parametrize("batches", [1, 4])
def test_dropped_duplicate_extends_deduplication_window(
    spark, tmp_path, batches, crash_after_publishing
):
    members = [(1, "A", 20), (2, None, None)]
    records = [
        (0, members, 0),
        (0, members, 0),
        (0, members, DAY),
        (0, members, 2 * DAY - 1),
        (0, members, 3 * DAY - 0.999),
        (0, members[::-1], 5),
        (None, None, 5),
        (None, [], 5),
        (None, [None], 5),
        (None, [(None, None, None)], 5),
        (None, None, 23 * HOUR),
    ]
    messages_df = make_messages_df(spark, records)
    feed = replay.Replay(replay.split_by_time_slices(messages_df, batches))
    output_path = str(tmp_path / "kept")
    checkpoint = str(tmp_path / "checkpoint")
    crash_after_publishing(1)
    replay_with_crash(
        feed, resends.deduplicate_messages(feed.stream(), output_path, checkpoint)
    )
    expected_df = messages_df.filter(col("message_id").isin(0, 4, 5, 6, 7, 8, 9))
    assert rows(
        read_committed(spark, output_path, schemas.TABLE_SCHEMAS["messages"])
    ) == rows(expected_df)


def test_deduplication_uses_single_scan_and_no_cache(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(
        resends, "append_once", lambda df, *args: (df.explain(), append_once(df, *args))
    )
    feed = replay.Replay(
        replay.split_by_week(
            make_messages_df(spark, [(n % 4, [], n) for n in range(10)])
        )
    )
    output_path = str(tmp_path / "kept")
    query = feed.play(
        resends.deduplicate_messages(
            feed.stream(), output_path, str(tmp_path / "checkpoint")
        )
    )
    assert rows(spark.read.parquet(output_path), "message_id") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
    assert sum(progress.numInputRows for progress in query.recentProgress) == 10
    plan = capsys.readouterr().out
    assert (plan.count("Scan"), plan.count("InMemory"), plan.count("Exchange")) == (
        1,
        0,
        0,
    )


@pytest.mark.parametrize("crash_at", [3, 4])
def test_deduplication_handles_edge_case_ids_and_arrival_times_after_crash(
    spark, tmp_path, crash_after_publishing, crash_at
):
    batches = [
        [
            (1, 9, "a"),
            (1, 9, "a"),
            (2, 9, "a"),
            (None, 9, "b"),
            (3, 9, None),
            (4, 9, None),
        ],
        [(5, 10, "a"), (6, 12, "")],
        [(7, 13, "c"), (7, 1, "d"), (8, 1, "d"), (9, 13, "c")],
        [(10, None, "c"), (11, 13, "e")],
        [(12, 2, "d")],
        [],
    ]
    input_dir = tmp_path / "inbox"
    output_path = str(tmp_path / "kept")
    input_dir.mkdir()
    stream = stream_files(spark, str(input_dir), schemas.TABLE_SCHEMAS["messages"])
    job = resends.deduplicate_messages(
        stream, output_path, str(tmp_path / "checkpoint")
    )
    crash_count = 0
    crash_after_publishing(crash_at)
    for batch_index, batch in enumerate(batches):
        records = [
            (message_id, timestamp_at(day and day * DAY), text, None)
            for message_id, day, text in batch
        ]
        pq.write_table(
            make_arrow_table("messages", records), input_dir / f"{batch_index}.parquet"
        )
        try:
            job.catch_up()
        except StreamingQueryException:
            crash_count += 1
            job.catch_up()
    output_rows = rows(
        read_committed(spark, output_path, schemas.TABLE_SCHEMAS["messages"]),
        "message_id",
    )
    assert [message_id for (message_id,) in output_rows] == [
        1,
        1,
        3,
        6,
        7,
        7,
        8,
        10,
        11,
        12,
    ] and crash_count == 1


def test_deduplication_evicts_expired_state(spark, tmp_path):
    hourly_df = make_messages_df(
        spark, [(hour, [], hour * HOUR) for hour in range(100)]
    )
    feed = replay.Replay(replay.split_by_time_slices(hourly_df, 4))
    output_path = str(tmp_path / "kept")
    checkpoint = str(tmp_path / "checkpoint")
    query = feed.play(
        resends.deduplicate_messages(
            feed.stream(), output_path, checkpoint, within="1 hour"
        )
    )
    assert spark.read.parquet(output_path).count() == 100
    assert query.lastProgress.stateOperators[0].numRowsTotal < 2 * 30


def test_leaderboards_and_state_recover_from_crash_between_write_and_commit(
    spark, tmp_path, crash_after_publishing
):
    windows = Windows.of(20, 10)
    records = [
        (time, members, time)
        for time, members in (*FIVE_MESSAGES, WATERMARK_ADVANCE_MESSAGE)
    ]
    observations_df = flatten(make_messages_df(spark, records))
    feed = replay.Replay(replay.split_by_time_slices(observations_df, 2))
    output_path = str(tmp_path / "boards")
    job = leaderboards.append_leaderboards(
        closed_changes(feed.stream(), windows, delay=10),
        output_path,
        str(tmp_path / "checkpoint"),
    )
    crash_after_publishing(2)
    replay_with_crash(feed, job)
    expected_df = leaderboard(
        window_changes(observations_df.filter("nationality != 'ZZ'"), windows)
    )
    assert rows(
        read_committed(spark, output_path, leaderboards.LEADERBOARD_SCHEMA)
    ) == rows(expected_df)


def test_baseline_state_is_evicted_once_no_window_needs_it(spark):
    records = [(day * DAY, 1, "A", 10 + day) for day in range(10)]
    feed = replay.Replay(
        replay.split_by_time_slices(make_observations_df(spark, records), 2)
    )
    queries = []
    stream = closed_changes(feed.stream(), Windows.of(60), offset="1 day")
    output_df = replay.capture_stream_output(
        stream, lambda job: queries.append(feed.play(job))
    )
    assert rows(output_df, "start_time", "prev_avg_age") == [
        (d * DAY, 9 + d) for d in range(1, 9)
    ]
    assert queries[0].lastProgress.stateOperators[0].numRowsTotal == 2


def test_daily_changes_shuffle_one_timestamp_and_four_sums_per_window(spark, capsys):
    feed = replay.Replay(
        replay.split_by_week(make_observations_df(spark, [(0, 1, "A", 10)]))
    )
    stream = closed_changes(feed.stream(), offset="1 day")
    replay.capture_stream_output(stream, lambda job: feed.play(job).explain())
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert re.findall(r"partial_(\w+)", plan) == ["sum"] * 4
    assert re.search(r"\.end\b.* - 1\).* AS window#", plan)


@pytest.mark.parametrize(
    "measure", [Measure(), Measure(count="device_id", null_key=False)]
)
def test_streaming_daily_changes_match_batch_on_edge_cases(spark, measure):
    baseline_members = [
        (1, "A", 20),
        (1, "A", 20),
        (2, "A", 50),
        (None, "B", None),
        (1, "C", 30),
    ]
    baseline_members += [(1, "", 0), (1, None, 40), (1, "gone", 9)]
    current_members = [
        (1, "A", 45),
        (1, "B", 7),
        (None, "C", None),
        (1, "", 5),
        (1, None, 9),
        (1, "new", 9),
    ]
    records = [(UNIX_EPOCH_OFFSET - 5, *row, 0) for row in baseline_members]
    records += [(UNIX_EPOCH_OFFSET + DAY + 10, *row, 1) for row in current_members] + [
        (None, 1, "A", 99, 1)
    ]
    observations_df = make_observations_df(spark, [*records, (0, 1, None, None, 1)])
    feed = replay.Replay(replay.split_by_time_slices(observations_df, 2))
    stream = closed_changes(feed.stream(), measure=measure, offset="1 day")
    expected = rows(
        window_changes(
            make_observations_df(spark, records), measure=measure, offset="1 day"
        )
    )
    assert (
        rows(replay.capture_stream_output(stream, feed.play)) == expected
        and len(expected) == 4 * 4
    )


def test_daily_changes_accept_late_rows_until_watermark_reaches_window_end(spark):
    records = [
        (15, 1, "A", 10, 0),
        (DAY + 15, 1, "A", 20, 0),
        (DAY + 320, 1, None, 1, 0),
    ]
    records += [(DAY + 15, 1, "A", 40, 1), (DAY + 329.999, 1, None, 1, 1)]
    records += [
        (25, 1, "A", 30, 2),
        (DAY + 25, 1, "A", 90, 2),
        (DAY + 339.999, 1, None, 1, 2),
    ]
    feed = replay.Replay(
        replay.split_by_period(make_observations_df(spark, records), 1)
    )
    stream = closed_changes(feed.stream(), Windows.of(20, 10), offset="1 day")
    assert rows(
        replay.capture_stream_output(stream, feed.play),
        "start_time",
        "prev_avg_age",
        "avg_age",
    ) == [
        (DAY, 10, 20),
        (DAY + 10, 20, 50),
    ]


def test_leaderboard_upsert_evicts_outranked_row(spark, tmp_path):
    batches = [
        [("A", 0, 1.0), ("B", 0, 2.0), ("C", 0, None), ("A", 30 * DAY, 4.0)],
        [("B", 0, 2.0), ("D", 0, 9.0)],
    ]
    first_df, second_df = (
        changes(spark, records).withColumn(replay.DELIVERY_COLUMN, lit(batch_index))
        for batch_index, records in enumerate(batches)
    )
    feed = replay.Replay(first_df.union(second_df))
    table = leaderboards.open_leaderboard_table(spark, str(tmp_path / "boards"))
    feed.play(
        leaderboards.upsert_leaderboards(
            feed.stream(), table, str(tmp_path / "checkpoint")
        )
    )
    assert rows(table.read(), "start_time", "rank", "nationality") == [
        (0, 1, "D"),
        (0, 2, "B"),
        (0, 3, "A"),
        (30 * DAY, 1, "A"),
    ]


def test_upsert_last_seen_is_idempotent_and_keeps_latest_values(
    spark, tmp_path, crash_after_publishing
):
    records = [(50, 1, "A", 30, 50), (50, 1, "B", None, 50)]
    records += [(10, 1, "Z", 99, 900), (5, 0, None, 7, 900)]
    feed = replay.Replay(
        replay.split_by_time_slices(make_observations_df(spark, records), 2)
    )
    table = devices.open_device_table(spark, str(tmp_path / "devices"))
    crash_after_publishing(1)
    replay_with_crash(
        feed,
        devices.upsert_last_seen(feed.stream(), table, str(tmp_path / "checkpoint")),
    )
    assert rows(table.read().drop("received_at")) == [
        (0, 5, 5, 1, None, 7),
        (1, 10, 50, 3, "B", None),
    ]


def test_small_upsert_writes_only_affected_devices(spark, tmp_path):
    def upsert_devices(run_name, device_count):
        observations_df = make_observations_df(
            spark, [(0, device_id, "A", 30) for device_id in range(device_count)]
        )
        feed = replay.Replay(replay.split_by_week(observations_df))
        table = devices.open_device_table(spark, str(tmp_path / "devices"))
        feed.play(
            devices.upsert_last_seen(feed.stream(), table, str(tmp_path / run_name))
        )
        return table

    upsert_devices("first", 5000)
    table = upsert_devices("second", 30)
    files = (tmp_path / "devices").rglob("*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in files) == 5030
    assert rows(table.read().groupBy("observations").count()) == [(1, 4970), (2, 30)]


def test_streams_keep_rows_from_before_1970(spark, tmp_path):
    near_epoch_records = [
        (UNIX_EPOCH_OFFSET + second, 1, "A", age, 0)
        for second, age in ((-7200, 10), (-5, 20), (5, 60))
    ]
    feed = replay.Replay(
        replay.split_by_week(
            make_observations_df(spark, [*near_epoch_records, (0, 2, "A", 30, 0)])
        )
    )
    finalized_df = make_observations_df(spark, near_epoch_records)
    uneven_windows = Windows.of(50, 11)

    averages = rows(
        replay.capture_stream_output(closed_averages(feed.stream()), feed.play)
    )
    assert averages == rows(moving_average(finalized_df)) and len(averages) == 13
    changes_df = replay.capture_stream_output(
        closed_changes(feed.stream(), uneven_windows)
    )
    assert rows(changes_df) == rows(window_changes(finalized_df, uneven_windows)) != []
    counts = rows(
        replay.capture_stream_output(devices.estimate_device_counts(feed.stream())),
        "start_time",
        "observations",
    )
    assert [count for _, count in counts] == [1] * 7 + [2] * 5 + [1]

    output_path = str(tmp_path / "visits")
    devices.append_visits(
        feed.stream(), output_path, str(tmp_path / "checkpoint")
    ).catch_up()
    assert rows(
        read_committed(spark, output_path, devices.VISITS_SCHEMA),
        "first_seen",
        "observations",
    ) == [
        (UNIX_EPOCH_OFFSET - 7200, 1),
        (UNIX_EPOCH_OFFSET - 5, 2),
    ]


def test_visit_ending_mid_millisecond_is_emitted_once_watermark_advances(
    spark, tmp_path
):
    observations_df = make_observations_df(
        spark, [(0.0005, 1, "A", 1), (900.0005, 2, "A", 1), (900.001, 2, "A", 1)]
    )
    feed = replay.Replay(
        replay.split_by_week(
            observations_df.filter(col("event_time") < timestamp_at(900.001))
        )
    )
    output_path = str(tmp_path / "visits")
    job = devices.append_visits(
        feed.stream(), output_path, str(tmp_path / "checkpoint")
    )
    feed.play(job)
    assert read_committed(spark, output_path, devices.VISITS_SCHEMA).isEmpty()

    observations_df.filter(col("event_time") == timestamp_at(900.001)).write.parquet(
        f"{feed.inbox}/next"
    )
    resumed_query = job.catch_up()
    assert rows(read_committed(spark, output_path, devices.VISITS_SCHEMA)) == [
        (1, 0.0005, 0.0005, 1)
    ]
    assert (
        "rocksdbPutCount" in resumed_query.lastProgress.stateOperators[0].customMetrics
    )


def test_deduplication_keeps_messages_older_than_watermark(spark, tmp_path):
    messages_df = make_messages_df(
        spark, [(n, [], day * DAY) for n, day in enumerate([9, 10, 1, 11])]
    )
    feed = replay.Replay(
        messages_df.withColumn(replay.DELIVERY_COLUMN, least("message_id", lit(2)))
    )
    output_path = str(tmp_path / "kept")
    query = feed.play(
        resends.deduplicate_messages(
            feed.stream(), output_path, str(tmp_path / "checkpoint")
        )
    )
    assert rows(
        read_committed(spark, output_path, schemas.TABLE_SCHEMAS["messages"])
    ) == rows(messages_df)
    (state,) = [progress for progress in query.recentProgress if progress.numInputRows][
        -1
    ].stateOperators
    assert (
        state.numRowsDroppedByWatermark > 0 and "rocksdbPutCount" in state.customMetrics
    )


@pytest.mark.parametrize("tables_reached", [1, 2, 3])
def test_fan_out_tables_are_consistent_after_crash_at_any_write(
    spark, tmp_path, crash_after_publishing, capsys, tables_reached
):
    windows = Windows.of(20, 10)
    observations_df = flatten(
        make_messages_df(spark, [*FIVE_MESSAGES, WATERMARK_ADVANCE_MESSAGE])
    )
    feed = replay.Replay(replay.split_by_week(observations_df))
    tables = TrendTables(spark, str(tmp_path))
    stream = closed_averages_with_changes(feed.stream(), windows)
    crash_after_publishing(tables_reached)
    replay_with_crash(
        feed, fan_out(stream, tables.outputs(), str(tmp_path / "checkpoint"))
    )

    finalized_df = observations_df.filter("nationality != 'ZZ'")
    output_df = tables.side_by_side()
    key_cols = ("nationality", "start_time")
    expected_df = window_changes(finalized_df, windows)
    assert rows(output_df, *key_cols, "avg_age") == rows(
        moving_average(finalized_df, windows), *key_cols, "avg_age"
    )
    assert rows(read_committed(spark, str(tmp_path / "changes"))) == rows(expected_df)
    assert rows(output_df.filter("rank > 0"), *key_cols, "rank") == rows(
        leaderboard(expected_df), *key_cols, "rank"
    )
    assert sum(" | 2023" in line for line in capsys.readouterr().out.splitlines()) == 7


def test_leaderboards_are_computed_once_for_table_and_console(
    spark, tmp_path, monkeypatch, capsys
):
    ranked_row_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            ranked_row_count.add(batch.num_rows)
            yield batch

    def build_instrumented_leaderboard(changes_df):
        leaderboard_df = leaderboard(changes_df)
        return leaderboard_df.mapInArrow(count_rows, leaderboard_df.schema)

    monkeypatch.setattr(
        "trendlens.streaming.fan_out.leaderboard", build_instrumented_leaderboard
    )
    records = [
        (1, 1, "A", 20),
        (1, 1, "A", 20),
        (12, 1, "A", 50),
        (1, 2, "B", 0),
        (12, 2, "B", 9),
    ]
    records += [(1, 3, "", None), (1, 4, "C", 7), (12, 5, None, 30), (None, 6, "A", 99)]
    feed = replay.Replay(
        replay.split_by_week(make_observations_df(spark, [*records, (600, 0, None, 1)]))
    )
    stream = closed_averages_with_changes(feed.stream())
    tables = TrendTables(spark, str(tmp_path))
    cached_rdds_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    feed.play(fan_out(stream, tables.outputs(), str(tmp_path / "checkpoint")))

    output_df = read_committed(
        spark, str(tmp_path / "boards"), leaderboards.LEADERBOARD_SCHEMA
    )
    assert rows(output_df) == rows(
        leaderboard(window_changes(make_observations_df(spark, records)))
    )
    strings_df = output_df.select(
        *(output_df[name].cast("string") for name in output_df.columns)
    )
    printed_lines = [
        line for line in capsys.readouterr().out.splitlines() if " | 2023" in line
    ]
    assert printed_lines == sorted(
        " | ".join(cells) for cells in strings_df.fillna("NULL").collect()
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdds_before
    assert ranked_row_count.value == len(printed_lines) > 0


def test_revisions_stop_and_state_is_evicted_after_window_closes(spark, tmp_path):
    records = [(5, 1, "A", 10, 5), (6, 1, "A", 30, DAY), (3 * DAY, 1, None, None, DAY)]
    records += [(7, 1, "A", 99, 2 * DAY), (3 * DAY, 1, None, 4, 2 * DAY)]
    feed = replay.Replay(
        replay.split_by_period(make_observations_df(spark, records), "1 day")
    )
    output_path = str(tmp_path / "revisions")
    checkpoint = str(tmp_path / "checkpoint")
    query = feed.play(
        append_revisions(feed.stream(), output_path, checkpoint, Windows.of("1 day"))
    )
    revisions_df = read_committed(spark, output_path, REVISIONS_SCHEMA).withColumn(
        "delivery", F.day("delivery")
    )
    assert rows(revisions_df.drop("end_time")) == [
        (None, 3 * DAY, 2, 1, None),
        (None, 3 * DAY, 3, 2, 4),
        ("A", 0, 1, 1, 10),
        ("A", 0, 2, 2, 20),
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_inactivity_equal_to_session_gap_continues_visit_across_batches(
    spark, tmp_path
):
    times_by_device = {
        1: [0, 0, 600, 1200, 1800.001],
        2: [2100],
        3: [2100.001],
        4: [3000],
        None: [9000],
    }
    records = [
        (time, device_id, "A", 1)
        for device_id, event_times in times_by_device.items()
        for time in event_times
    ]
    random.Random(3).shuffle(records)
    feed = replay.Replay(
        replay.split_by_cutoff(
            make_observations_df(spark, records), lit(timestamp_at(1000))
        )
    )
    output_path = str(tmp_path / "visits")
    conf_before = spark.conf.getAll
    job = devices.append_visits(
        feed.stream(), output_path, str(tmp_path / "checkpoint")
    )
    feed.play_with_restarts(job)
    assert rows(read_committed(spark, output_path, devices.VISITS_SCHEMA)) == [
        (1, 0, 1200, 4),
        (1, 1800.001, 1800.001, 1),
        (2, 2100, 2100, 1),
    ]
    assert spark.conf.getAll == conf_before
