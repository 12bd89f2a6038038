"""Tests that the core operators produce scalable physical plans."""

from __future__ import annotations

import re

import pytest

from tests.builders import timestamp_at, changes, rows
from trendlens import moving_average, reports, top_movers, window_changes
from trendlens.operators import devices, lateness, series, shares
from trendlens.plans import averages, stored
from trendlens.sources.tables import (
    read_period,
    read_table,
    with_day,
    write_partitioned,
)
from trendlens.streaming.fan_out import TrendTables

PARTIAL_GROUP_LIMIT_PATTERN = (
    r"WindowGroupLimit.*Partial\n(.*(Sort|Project).*\n)*.*FileScan"
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("offset", [None, "1 day"])
def test_window_changes_uses_one_pruned_scan_and_no_join(
    spark, sample_dir, plan_of, offset
):
    plan = plan_of(
        window_changes(read_table(spark, sample_dir, "observations"), offset=offset)
    )
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        2,
        0,
    )
    assert "ReadSchema: struct<event_time:timestamp,nationality:string,age:int>" in plan
    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(nationality\)", plan)


def test_rows_are_preaggregated_before_exploding_into_windows(
    spark, sample_dir, plan_of
):
    plan = plan_of(moving_average(read_table(spark, sample_dir, "observations")))
    operators = re.findall(r"\+- (HashAggregate|Exchange|Generate)", plan)[::-1]
    assert operators[:3] == ["HashAggregate", "Exchange", "HashAggregate"]
    assert operators[-4:] == ["Exchange", "Generate", "HashAggregate", "HashAggregate"]


def test_grouping_key_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    averages_df = moving_average(read_table(spark, sample_dir, "observations"))
    assert "EqualTo(nationality,XYK)" in plan_of(
        averages_df.filter("nationality = 'XYK'")
    )


@pytest.mark.parametrize("bucket", [None, "1 day"])
@pytest.mark.parametrize("may_repeat", [False, True])
def test_top_movers_applies_group_limit_before_single_shuffle(
    spark, sample_dir, plan_of, bucket, may_repeat
):
    changes_df = read_table(spark, sample_dir, "stored_changes")
    plan = plan_of(top_movers(changes_df, bucket=bucket, may_repeat=may_repeat))
    assert re.search(PARTIAL_GROUP_LIMIT_PATTERN, plan) and plan.count("Exchange") == 1


def test_ranking_reports_apply_group_limit_directly_after_scan(
    spark, sample_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(reports, "materialize", lambda df: df)
    for job in (stored.top_nationalities_report, stored.leaderboard_rank_moves):
        assert re.search(PARTIAL_GROUP_LIMIT_PATTERN, plan_of(job(spark, sample_dir)))


def test_read_period_prunes_partitions(spark, tmp_path, plan_of):
    write_partitioned(
        with_day(changes(spark, [("A", 0, 1.0)])), str(tmp_path / "table"), "day"
    )
    plan = plan_of(
        read_period(
            spark, str(tmp_path / "table"), timestamp_at(0), timestamp_at(86_400)
        )
    )
    assert re.search(r"PartitionFilters: \[[^]]*>= 2024-01-01[^]]*<= 2024-01-01", plan)


def test_trend_tables_join_on_start_time_first_and_prune_unused_columns(
    spark, tmp_path, plan_of, session_option
):
    session_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    changes_df = changes(
        spark, [("A", 0, 1.0), ("", 0, None), ("A", 10, None), (None, 0, None)]
    )
    is_paired = (changes_df["start_time"] == timestamp_at(0)) & changes_df[
        "nationality"
    ].isNotNull()
    tables = TrendTables(spark, str(tmp_path))
    assert rows(tables.side_by_side()) == []
    for write_batch in tables.outputs():
        write_batch(changes_df.withColumn("paired", is_paired), "only")
    result_df = tables.side_by_side()
    assert rows(
        result_df, "nationality", "start_time", "paired", "percentage_increase", "rank"
    ) == [
        (None, 0, False, None, None),
        ("", 0, True, None, 2),
        ("A", 0, True, 1.0, 1),
        ("A", 10, False, None, None),
    ]
    plan = plan_of(result_df)
    assert (
        plan.count("SortMergeJoin [start_time") == 2 and "prev_start_time" not in plan
    )


def test_timestamp_is_parsed_once_per_message(spark, sample_dir, plan_of):
    assert (
        plan_of(averages.group_membership_average(spark, sample_dir)).count("try_cast")
        == 1
    )


@pytest.mark.parametrize(
    "operator",
    [
        series.gaps,
        series.smooth,
        shares.share_changes,
        shares.attribute_daily_change,
        devices.frequent,
    ],
)
def test_operator_reuses_exchange_for_shared_aggregates(
    spark, sample_dir, plan_of, operator
):
    result_df = operator(read_table(spark, sample_dir, "observations"))
    result_df.toArrow()
    assert "ReusedExchange" in plan_of(result_df)


@pytest.mark.parametrize("analysis", [lateness.delay_tradeoff, lateness.watermark_bias])
def test_lateness_analysis_uses_one_scan_and_no_join_on_received_at(
    spark, sample_dir, plan_of, analysis
):
    result_df = analysis(read_table(spark, sample_dir, "observations"))
    result_df.toArrow()
    plan = plan_of(result_df).split("== Initial Plan ==")[0]
    assert "ReusedExchange" in plan and plan.count("FileScan") == 1
    assert not re.search(r"Join \[received_at", plan)
