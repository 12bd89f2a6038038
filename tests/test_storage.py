"""Tests for table storage, table maintenance and report exports."""

from __future__ import annotations

import re
import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, floor, lit

from tests.builders import (
    make_arrow_table,
    make_change_row,
    changes,
    make_observations_df,
    read_report_rows,
    rows,
)
from trendlens import Windows, window_changes
from trendlens.functions.durations import DAY
from trendlens.operators.maintenance import (
    CorrectableChangeTable,
    audit_changes,
    compact_changes,
)
from trendlens.reports import (
    write_moving_average_report,
    write_top_nationalities_report,
)
from trendlens.sources import layered, schemas
from trendlens.sources.exports import read_report
from trendlens.sources.scratch import materialize, get_shared_folder
from trendlens.sources.tables import (
    append_once,
    read_file_tree,
    read_committed,
    read_table,
    stream_table,
)
from trendlens.sources.versioned import VersionedTable
from trendlens.streaming.sinks import to_parquet

EDGE_CASE_NAMES = [
    "",
    " padded ",
    'a,"b"',
    "two\nlines",
    "back\\slash",
    "null",
    "ＸＯＲ",
    "🏳",
    "#x",
]


def write_changes(path: Path, records) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table("stored_changes", [make_change_row(*row) for row in records]),
        path,
    )


def test_moving_average_report_keeps_all_rows_sorted_across_files(
    spark, tmp_path, session_option
):
    records = [
        (name, start, 1.5)
        for start in range(900, -100, -10)
        for name in EDGE_CASE_NAMES
    ]
    records += [("copied", 50, None)] * 1000
    write_changes(tmp_path / "output" / "a.parquet", records[:300])
    write_changes(tmp_path / "output" / "x=1" / "deep" / "b.parquet", records[300:])
    (tmp_path / "output" / "notes.txt").write_text("not a table")
    session_option("spark.sql.adaptive.coalescePartitions.enabled", "false")

    changes_df = read_file_tree(spark, str(tmp_path / "output"))
    report = write_moving_average_report(
        changes_df, str(tmp_path / "results"), numbered=True
    )

    expected = sorted((start, name) for name, start, _ in records)
    assert rows(report.rows, "line_no", "start_time", "nationality") == [
        (line_no, *row) for line_no, row in enumerate(expected, 1)
    ]
    assert re.fullmatch(r"moving_avg_\d{8}T[\d.]+Z", Path(report.path).name)
    csv_rows = read_report_rows(report.path)
    assert list(csv_rows[0]) == changes_df.columns
    assert csv_rows[0]["start_time"] == "2023-12-31T23:58:30.000000Z"
    assert [row["nationality"] for row in csv_rows] == [name for _, name in expected]
    assert rows(read_report(spark, report.path, schemas.CHANGES_SCHEMA)) == rows(
        changes_df
    )
    # Over half of the rows are identical. Despite this skew, they are spread over several tasks.
    files = Path(report.path).glob("*.csv")
    assert sum("copied" in file.read_text(encoding="utf-8") for file in files) >= 3


@pytest.mark.parametrize("folder_exists", [False, True])
def test_no_input_files_logs_message_and_skips_report(
    spark, tmp_path, caplog, folder_exists
):
    if folder_exists:
        (tmp_path / "output" / "empty").mkdir(parents=True)
    changes_df = read_file_tree(spark, str(tmp_path / "output"))
    report = write_moving_average_report(
        changes_df, str(tmp_path / "results"), numbered=True
    )
    assert (report.path, report.rows.count()) == (None, 0)
    assert report.rows.dtypes == [("line_no", "bigint"), *changes_df.dtypes]
    assert "No stored changes" in caplog.text
    assert not (tmp_path / "results").exists()


def test_top_nationalities_report_writes_deduplicated_rows(spark, tmp_path):
    changes_df = changes(
        spark, [("A", 0, 5.0)] * 3 + [("B", 4, 5.0), ("C", 0, None), ("D", 0, -1.0)]
    )
    report = write_top_nationalities_report(changes_df, str(tmp_path))
    assert Path(report.path).name.startswith("top_nationalities_")
    written_rows = sorted(
        (int(row["rank"]), row["nationality"]) for row in read_report_rows(report.path)
    )
    assert (
        written_rows
        == rows(report.rows, "rank", "nationality")
        == [(1, "A"), (2, "B"), (3, "D")]
    )


def test_only_read_file_tree_includes_uncommitted_files(spark, tmp_path):
    source_file = tmp_path / "stored_changes.parquet"
    output_dir = tmp_path / "output"
    write_changes(source_file, [("A", 0, 1.0)])
    stream = stream_table(spark, str(tmp_path), "stored_changes")
    to_parquet(stream, str(output_dir), str(tmp_path / "checkpoint")).catch_up()
    (output_dir / "older").mkdir()
    shutil.copy(source_file, output_dir / "older" / "stray.parquet")
    assert read_committed(spark, str(output_dir)).count() == 1
    assert read_file_tree(spark, str(output_dir)).count() == 2


@pytest.fixture
def numbers(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint", floor(col("id") / 10))
    table.replace(spark.range(5, 25, 10))
    return table


def test_upsert_rewrites_only_affected_partitions(spark, numbers):
    before_df = numbers.read()
    numbers.upsert(
        spark.range(16, 30, 10), lambda existing_df, new_df: existing_df.union(new_df)
    )
    assert rows(numbers.read()) == [(5,), (15,), (16,), (26,)]
    assert len(set(before_df.inputFiles()) & set(numbers.read().inputFiles())) == 1
    assert rows(before_df) == [(5,), (15,)]
    assert [Path(folder).name for folder in numbers.unused_folders()] == ["part=1"]


def test_replaced_version_is_retained_and_listed_as_unused(spark, numbers):
    numbers.replace(spark.range(0))
    assert rows(numbers.read()) == []
    (unused_dir,) = numbers.unused_folders()
    assert list(Path(unused_dir).rglob("*.parquet"))


def test_failed_write_leaves_table_unchanged(spark, numbers):
    failing_df = spark.range(50).filter(
        assert_true(col("id") < 49, "made-up failure").isNull()
    )
    with pytest.raises(Exception, match="made-up failure"):
        numbers.replace(failing_df)
    assert rows(numbers.read()) == [(5,), (15,)]


def test_merge_late_is_cumulative_and_idempotent(spark, tmp_path):
    windows = Windows.of(20, 10)
    on_time_records = [(5, 1, "A", 20), (5, 2, "B", 30), (2 * DAY + 5, 1, "A", 40)]
    first_batch = [(15, 3, "A", 60)]
    second_batch = [(25, 4, "A", 10), (25, 5, None, 99)]
    table = CorrectableChangeTable(spark, str(tmp_path), windows)
    table.create(make_observations_df(spark, on_time_records))
    unaffected_files = {
        file for file in table.read().inputFiles() if "2024-01-03" in file
    }

    table.merge_late(make_observations_df(spark, first_batch), "first")
    table.merge_late(make_observations_df(spark, second_batch), "second")
    merged_rows = rows(table.read())
    table.merge_late(make_observations_df(spark, second_batch), "second")
    table.merge_late(make_observations_df(spark, first_batch), "first")

    assert rows(table.read()) == merged_rows
    expected_df = window_changes(
        make_observations_df(spark, on_time_records + first_batch + second_batch),
        windows,
    )
    assert [row[:-1] for row in merged_rows] == rows(expected_df)
    assert rows(table.read(), "nationality", "start_time", "action") == [
        ("A", 0, "updated"),
        ("A", 10, "inserted"),
        ("A", 20, "inserted"),
        ("A", 2 * DAY, "unchanged"),
        ("B", 0, "unchanged"),
    ]
    assert unaffected_files and unaffected_files <= set(table.read().inputFiles())


def test_merge_late_prunes_unaffected_pane_partitions(spark, tmp_path):
    on_time_records = [(day * DAY + 5, 1, "A", 20) for day in range(5)]
    late_records = [(3 * DAY - 5, 2, "A", 60)]
    table = CorrectableChangeTable(spark, str(tmp_path))
    table.create(make_observations_df(spark, on_time_records))
    for day in ("01", "02", "05"):
        (file,) = (tmp_path / "panes").rglob(f"part=2024-01-{day}/*.parquet")
        file.write_bytes(b"made-up damage")
    table.merge_late(make_observations_df(spark, late_records), "late")
    expected_df = window_changes(
        make_observations_df(spark, on_time_records + late_records)
    )
    assert rows(table.read().drop("action")) == rows(expected_df)


def test_change_table_creation_can_be_retried_after_crash(spark, tmp_path, monkeypatch):
    def failing_replace(df):
        raise RuntimeError("made-up crash")

    observations_df = make_observations_df(spark, [(5, 1, "A", 20)])
    failing_table, retry_table = (
        CorrectableChangeTable(spark, str(tmp_path)) for _ in range(2)
    )
    monkeypatch.setattr(failing_table.table, "replace", failing_replace)
    with pytest.raises(RuntimeError, match="made-up crash"):
        failing_table.create(observations_df)
    retry_table.create(observations_df)
    assert rows(retry_table.read().drop("action")) == rows(
        window_changes(observations_df)
    )
    assert rows(retry_table.panes.read(), "rows") == [(1,)]


def test_small_layers_are_compacted_without_rewriting_large_layer(
    spark, tmp_path, monkeypatch
):
    def sum_counts(counts_df):
        return counts_df.groupBy("id").agg(F.sum("n").alias("n"))

    monkeypatch.setattr(layered, "LOOSE_LAYERS", 2)
    table = layered.LayeredTable(
        spark, str(tmp_path), "id bigint, n bigint", sum_counts
    )
    for label, size in [("a", 50), ("b", 2), ("c", 2), ("c", 2), ("d", 0), ("e", 2)]:
        table.add(spark.range(size).withColumn("n", lit(1)), label)
    assert rows(table.read()) == [(key, 4 if key < 2 else 1) for key in range(50)]
    layers = {Path(file).parent.name for file in table.read().inputFiles()}
    assert len(layers) == 2 and "version=0000000001" in layers
    assert table.unused_folders() and not layers & {
        Path(f).name for f in table.unused_folders()
    }

    table.add(spark.range(60).withColumn("n", lit(1)), "f")
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1


def test_append_once_skips_empty_batch(spark, tmp_path):
    append_once(spark.range(0), str(tmp_path), "empty")
    append_once(spark.range(1), str(tmp_path), "full")
    assert {file.parent.name for file in tmp_path.rglob("*.parquet")} == {"batch=full"}


def test_compaction_deduplicates_and_writes_one_file_per_day(
    spark, sample_dir, tmp_path
):
    source_df = read_table(spark, sample_dir, "stored_changes")
    compacted_path = str(tmp_path / "once")
    recompacted_path = str(tmp_path / "twice")
    day_count = compact_changes(source_df.repartition(20), compacted_path).count()
    assert len(list(Path(compacted_path).glob("day=*/*.parquet"))) == day_count
    assert rows(read_committed(spark, compacted_path)) == rows(source_df.distinct())
    assert (
        compact_changes(read_committed(spark, compacted_path), recompacted_path)
        .filter("rows_in != rows_out")
        .isEmpty()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        compact_changes(source_df, compacted_path)


def test_audit_counts_each_violation_type(spark):
    valid_records = [
        ("A", 0, 25.0, 40.0, 50.0),
        ("A", 10, None, 50.0, None),
        ("A", 90, 0.0, 7.0, 7.0),
    ]
    invalid_records = [
        valid_records[0],
        ("B", 3, 0.0, 1.0, 1.0),
        ("C", 0, 9.0, 1.0, 1.0),
        ("A", 20, 0.0, 5.0, 5.0),
    ]
    assert rows(audit_changes(changes(spark, valid_records)).drop("day")) == [
        (3, 0, 0, 0, 0)
    ]
    assert rows(
        audit_changes(changes(spark, valid_records + invalid_records)).drop("day")
    ) == [(6, 1, 1, 1, 1)]


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert all(urlparse(get_shared_folder(spark)).path in file for file in files)


def mock_session_without_shared_dir(master):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_folder_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session_without_shared_dir(master))


def test_local_session_creates_and_reuses_shared_folder():
    session = mock_session_without_shared_dir("local[2]")
    assert get_shared_folder(session) == get_shared_folder(session)
    assert Path(get_shared_folder(session)).is_dir()
