"""Tests for the command-line interface."""

from __future__ import annotations

import json
import shutil

import pytest

from tests.builders import (
    FIVE_MESSAGES,
    WATERMARK_ADVANCE_MESSAGE,
    read_report_rows,
    rows,
    time_text,
)
from trendlens.cli import main
from trendlens.plans.catalog import JOBS
from trendlens.sources.tables import read_committed


@pytest.fixture
def bodies(tmp_path):
    def make_payload(event_time, members):
        participants = [
            dict(zip(("device_id", "nationality", "age"), m)) for m in members
        ]
        return json.dumps(
            {"timestamp": time_text(event_time), "participants": participants}
        )

    path = tmp_path / "requests" / "bodies.txt"
    path.parent.mkdir()
    path.write_text(
        "\n".join(
            [
                *(
                    make_payload(*message)
                    for message in (*FIVE_MESSAGES, WATERMARK_ADVANCE_MESSAGE)
                ),
                "{}",
            ]
        )
    )
    return [str(path.parent), "--payload-format", "text"]


def list_report_names(results_dir):
    return sorted(path.name.rsplit("_", 1)[0] for path in results_dir.iterdir())


def test_runs_pipeline_steps_individually(spark, tmp_path, bodies, capsys):
    common_args = ["--root", str(tmp_path), "--window", "20 seconds"]
    main(["ingest", *bodies, *common_args])
    main(["track", "--once", *common_args])
    main(["report", "moving-average", *common_args])
    main(["report", "top", "--places", "1", *common_args])
    main(["backfill", str(tmp_path / "backfill"), *common_args])

    stdout = capsys.readouterr().out
    assert "Received 7 payloads and rejected 1" in stdout
    assert "Stored 10 changes" in stdout
    assert read_committed(spark, str(tmp_path / "output")).count() == 9
    assert list_report_names(tmp_path / "results") == [
        "moving_avg",
        "top_nationalities",
    ]

    def count_report_rows(*args):
        main(["report", *args, *common_args])
        return len(
            read_report_rows(capsys.readouterr().out.strip().removeprefix("Wrote "))
        )

    assert (
        count_report_rows("moving-average", "--backfill", str(tmp_path / "backfill"))
        == 10
    )
    shutil.copytree(tmp_path / "output", tmp_path / "copy")
    shutil.copytree(tmp_path / "copy", tmp_path / "output" / "older")
    assert (
        count_report_rows("moving-average"),
        count_report_rows("moving-average", "--all-files"),
    ) == (9, 18)
    assert count_report_rows("top") == count_report_rows("top", "--all-files") == 7
    time_range_args = [
        "--since",
        "2024-01-01 00:00:10",
        "--until",
        "2024-01-01T01:01:00+01:00",
    ]
    assert (
        count_report_rows("moving-average", *time_range_args),
        count_report_rows("top", "--all-files", *time_range_args),
    ) == (4, 3)

    main(["archive", "--older-than", "0 seconds", *common_args])
    assert "Archived 6 messages" in capsys.readouterr().out


def test_streaming_ingestion_ranking_and_compaction(spark, tmp_path, bodies):
    common_args = ["--root", str(tmp_path), "--window", "20 seconds"]
    for _ in range(2):
        main(["receive", *bodies, "--once", "--max-files", "1", *common_args])
        main(["rank", "--once", "--places", "1", *common_args])
    main(["track", "--once", *common_args])
    main(["compact", str(tmp_path / "compacted"), *common_args])

    leaderboards_df = spark.read.parquet(str(tmp_path / "results" / "leaderboards"))
    assert rows(leaderboards_df, "start_time", "nationality") == [
        (0, "DE"),
        (10, "DE"),
        (60, "US"),
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "results" / "intake" / "rejected"))
    assert rows(rejected_df, "body", "reason") == [("{}", "empty_object")]
    assert read_committed(spark, str(tmp_path / "compacted")).count() == 9


def test_reads_settings_from_environment_variables(
    spark, tmp_path, bodies, monkeypatch
):
    for name in ("INPUT", "OUTPUT", "CHECKPOINT", "RESULTS"):
        monkeypatch.setenv(f"{name}_DIR", str(tmp_path / name))
    monkeypatch.setenv("WINDOW_DURATION", "20 seconds")
    main(["run", *bodies])
    assert read_committed(spark, str(tmp_path / "OUTPUT")).count() == 9
    assert list_report_names(tmp_path / "RESULTS") == [
        "moving_avg",
        "top_nationalities",
    ]


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["--root", "unused", "--output-format", "csv"], "parquet or console"),
        ([], "--input-dir"),
    ],
)
def test_invalid_settings_exit_with_error_message(arguments, complaint, capsys):
    with pytest.raises(SystemExit):
        main(["track", *arguments])
    assert complaint in capsys.readouterr().err.splitlines()[-1]


def test_lists_and_runs_jobs(spark, sample_dir, tmp_path, capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    main(["job", "weekly_top_movers", sample_dir, "--save", str(tmp_path / "boards")])
    assert not spark.read.parquet(str(tmp_path / "boards")).isEmpty()
