"""Tests that task count, not task size, grows with batch size and that results are unchanged."""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import (
    FIVE_MESSAGES,
    WATERMARK_ADVANCE_MESSAGE,
    make_messages_df,
    rows,
)
from tests.compare import assert_matches_sql
from trendlens import Settings, Tracker
from trendlens.plans.catalog import JOBS
from trendlens.sources.message_files import land_messages
from trendlens.sources.tables import stream_table
from trendlens.streaming import replay, sinks, sizing


@pytest.fixture
def started(monkeypatch):
    """Record each streaming query started during a test, along with its Spark config at startup."""
    original_start = sinks.DataStreamWriter.start
    queries = []

    def start_and_record(writer):
        conf = writer._spark.conf.getAll
        queries.append((original_start(writer), conf))
        return queries[-1][0]

    monkeypatch.setattr(sinks.DataStreamWriter, "start", start_and_record)
    return queries


@pytest.fixture
def assert_state_is_spread(spark, awkward_dir, started, monkeypatch):
    """Check a job's state partitioning when its input needs more partitions than there are cores."""

    def check_job(job_name, table_name):
        input_bytes = os.path.getsize(f"{awkward_dir}/{table_name}.parquet")
        partition_bytes = input_bytes // (spark.sparkContext.defaultParallelism + 8)
        monkeypatch.setattr(sizing, "COLUMNAR_BYTES", partition_bytes)
        original_conf = spark.conf.getAll
        result_df = JOBS[job_name].run(spark, awkward_dir)
        assert_matches_sql(result_df, JOBS[job_name].sql, awkward_dir, least_rows=1)
        ((query, conf),) = started
        assert query.lastProgress.stateOperators[0].numShufflePartitions == math.ceil(
            input_bytes / partition_bytes
        )
        assert conf["spark.sql.streaming.stateStore.unloadOnCommit"] == "true"
        assert spark.conf.getAll == original_conf

    return check_job


def test_large_file_is_streamed_in_small_splits(spark, tmp_path, session_option):
    session_option("spark.sql.files.minPartitionNum", "1")
    observations = pa.table({"device_id": np.arange(4_000_000)})
    path = tmp_path / "observations.parquet"
    pq.write_table(
        observations,
        path,
        row_group_size=100_000,
        compression="none",
        use_dictionary=False,
    )
    stream_df = stream_table(spark, str(tmp_path), "observations")
    tasks_df = replay.capture_stream_output(
        stream_df.select(spark_partition_id().alias("task"))
    )
    counts = [count for _, count in rows(tasks_df.groupBy("task").count())]
    assert sum(counts) == 4_000_000 and max(counts) <= 1_100_000


def test_device_visits_state_partitions_scale_with_input_size(assert_state_is_spread):
    assert_state_is_spread("stream_device_visits", "observations")


def test_moving_average_state_partitions_scale_with_input_size(assert_state_is_spread):
    assert_state_is_spread("stream_moving_average", "observations")


def test_tracker_catch_up_partitions_scale_with_input_size(
    spark, tmp_path, monkeypatch
):
    tracker = Tracker(spark, Settings.under(str(tmp_path), window="20 seconds"))
    land_messages(
        make_messages_df(spark, [*FIVE_MESSAGES, WATERMARK_ADVANCE_MESSAGE]),
        tracker.settings.input_dir,
    )
    input_bytes = sum(
        file.stat().st_size for file in (tmp_path / "input").glob("part-*")
    )
    monkeypatch.setattr(sizing, "TEXT_BYTES", math.ceil(input_bytes / 11))
    assert tracker.catch_up().lastProgress.stateOperators[0].numShufflePartitions == 11
    assert tracker.changes().count() == 9


def test_small_batches_use_one_state_partition_per_core_on_cluster(
    spark, awkward_dir, started, monkeypatch
):
    monkeypatch.setattr(sinks, "is_local", lambda session: False)
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", 3 * cores)
    job = JOBS["stream_age_changes_live"]
    assert_matches_sql(
        job.run(session, awkward_dir), job.sql, awkward_dir, least_rows=1
    )
    ((query, conf),) = started
    assert {
        state.numShufflePartitions for state in query.lastProgress.stateOperators
    } == {cores}
    assert "FileSystemBased" in conf["spark.sql.streaming.checkpointFileManagerClass"]
    assert session.conf.get("spark.sql.shuffle.partitions") == str(3 * cores)


def test_top_movers_state_partitions_scale_with_input_size(assert_state_is_spread):
    assert_state_is_spread("stream_specified_top_movers", "messages")
