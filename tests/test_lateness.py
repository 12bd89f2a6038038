"""Tests for watermark data loss, checked against hand-computed values and a streaming query."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

from pyspark.sql.functions import spark_partition_id, unix_seconds

from tests.awkward import UNIX_EPOCH_OFFSET
from tests.builders import make_observations_df, rows
from trendlens import Windows, closed_averages, moving_average
from trendlens.functions.durations import HOUR
from trendlens.functions.windows import MINUTE_WINDOWS
from trendlens.operators.lateness import (
    compute_arrival_totals,
    delay_tradeoff,
    find_faulty_clocks,
    watermark_bias,
)
from trendlens.streaming import replay


def test_lateness_depends_only_on_strictly_earlier_arrivals(spark):
    observations = [
        (100, 1, "A", 1, 100),
        (5, 1, "A", 1, 100),
        (5, 1, "A", 1, 3 * HOUR),
    ]
    assert rows(
        delay_tradeoff(make_observations_df(spark, observations), [0, 40, 41, 90, 91])
    ) == [
        (0, 3, 0, 1, 6),
        (40, 3, 0, 1, 6),
        (41, 3, 1, 0, 5),
        (90, 3, 1, 0, 1),
        (91, 3, 0, 0, 0),
    ]


def test_predicted_watermark_bias_matches_streaming_output(spark):
    windows = Windows.of(25, 10)
    batches = [
        [(2, 10), (14, 20), (41, 30)],
        [(4, 90), (16, 70), (39, 50)],
        [(22, 5), (500, 1)],
    ]
    observations_df = make_observations_df(
        spark,
        [
            (time, 1, "A", age, n)
            for n, batch in enumerate(batches)
            for time, age in batch
        ],
    )
    source = replay.Replay(
        observations_df.withColumn(replay.DELIVERY_COLUMN, unix_seconds("received_at"))
    )
    output_df = replay.capture_stream_output(
        closed_averages(source.stream(), windows, delay=10), source.play
    )

    batch_avgs = dict(
        rows(
            moving_average(observations_df.filter("age > 1"), windows),
            "start_time",
            "avg_age",
        )
    )
    biased_avgs = dict(
        rows(watermark_bias(observations_df, 10, windows), "start_time", "live_avg_age")
    )
    assert biased_avgs == {-20: 10, -10: 15, 0: 15}
    assert dict(rows(output_df, "start_time", "avg_age")) == batch_avgs | biased_avgs


def test_skewed_hour_is_distributed_across_tasks(spark, session_option):
    session_option("spark.sql.adaptive.enabled", "false")
    event_times = random.Random(1).choices(range(HOUR), k=HOUR)
    observations_df = make_observations_df(
        spark, [(time, 1, "A", 1, second) for second, time in enumerate(event_times)]
    )
    arrivals_df = compute_arrival_totals(observations_df, MINUTE_WINDOWS).withColumn(
        "task", spark_partition_id()
    )
    actual = rows(arrivals_df, "received_at", "frontier", "task")
    expected_frontiers = [
        None,
        *(latest - UNIX_EPOCH_OFFSET for latest in accumulate(event_times[:-1], max)),
    ]
    assert [frontier for _, frontier, _ in actual] == expected_frontiers
    assert max(Counter(task for *_, task in actual).values()) < HOUR / 4


def test_detects_clocks_that_run_ahead_or_were_reset(spark):
    observations = [
        (45, 1, "A", 1, 0),
        (9, 1, "A", 1, 8),
        (0, 2, "A", 1, HOUR),
        (UNIX_EPOCH_OFFSET, 3, "A", 1, 7),
    ]
    assert rows(find_faulty_clocks(make_observations_df(spark, observations))) == [
        (1, 2, 0, 45, 8),
        (3, 0, 1, None, 7),
    ]
