"""Tests for co-occurrence and companion circles against brute-force reference results."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tests.builders import make_messages_df, rows
from trendlens.operators import circles, joins
from trendlens.operators.graph import connected_components
from trendlens.operators.groups import compute_cooccurrence
from trendlens.plans.groups import companion_circles
from trendlens.sources.scratch import materialize
from trendlens.sources.tables import read_table


def brute_force_circles(messages_df):
    times_by_pair = defaultdict(set)
    for message in messages_df.filter("time_text IS NOT NULL").toArrow().to_pylist():
        device_ids = {
            member["device_id"] for member in message["participants"] or [] if member
        }
        for pair in itertools.permutations(device_ids - {None, 0}, 2):
            times_by_pair[pair].add(message["time_text"])
    companions = defaultdict(set)
    for (device, other), timestamps in times_by_pair.items():
        if len(timestamps) > 1:
            companions[device].add(other)

    result, unvisited = [], set(companions)
    while unvisited:
        circle = frontier = {unvisited.pop()}
        while frontier:
            frontier = (
                set().union(*(companions[device] for device in frontier)) - circle
            )
            circle = circle | frontier
        unvisited -= circle
        id_and_size = min(circle), len(circle)
        result += [(device, *id_and_size, len(companions[device])) for device in circle]
    return sorted(result)


def make_group_message(time_text, device_ids):
    return time_text, [(device, "A", 30) for device in device_ids]


def test_circles_match_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force_circles(read_table(spark, sample_dir, "messages"))
    assert rows(companion_circles(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    "largest_group, broadcast", [(1, True), (3, False), (5, True), (99, True)]
)
def test_circles_are_independent_of_large_group_threshold(
    spark, monkeypatch, largest_group, broadcast
):
    monkeypatch.setattr(circles, "TILE", 3)
    if not broadcast:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    materialized_dfs = []
    for module in (circles, joins):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: materialized_dfs.append(df) or materialize(df),
        )
    rng = random.Random(5)
    messages = [("t", None), ("t", []), ("t", [None, (1, "A", 1)])]
    for _ in range(170):
        base_id = rng.randrange(-150, 150)
        candidate_ids = [None, 0, *range(base_id, base_id + 14)]
        device_ids = rng.choices(candidate_ids, k=rng.choice([1, 2, 2, 3, 4, 6, 12]))
        messages.append(
            make_group_message(rng.choice(["t1", "t2", "t3", "", None]), device_ids)
        )
    repeated_groups = [("t4", members) for _, members in messages[30:40]]
    messages_df = make_messages_df(spark, messages + messages[:30] + repeated_groups)
    expected = brute_force_circles(messages_df)
    assert len({circle_id for _, circle_id, *_ in expected}) > 5
    assert rows(circles.find_circles(messages_df, largest_group)) == expected
    assert (
        sum({"device_id", "other", "low"} <= set(df.columns) for df in materialized_dfs)
        == 1
    )


def test_repeated_large_group_is_counted_without_enumerating_pairs(spark):
    size = 30_000
    messages = [
        make_group_message("t1", range(1, size + 1)),
        make_group_message("t2", range(2, size + 2)),
    ]
    messages += [
        make_group_message("t3", [device, device + 1]) for device in range(1, size, 50)
    ]
    result_df = circles.find_circles(make_messages_df(spark, messages))
    assert rows(
        result_df.groupBy("circle_id", "circle_size", "companions").count()
    ) == [
        (1, size, 1, 1),
        (1, size, size - 2, size - 2),
        (1, size, size - 1, 1),
    ]


def test_single_large_group_only_confirms_pairs_from_other_groups(spark):
    side = 150
    grid = [range(1 + row * side, 1 + (row + 1) * side) for row in range(side)]
    triples = [
        line[n : n + 3] for line in (*grid, *zip(*grid)) for n in range(0, side, 3)
    ]
    messages = [
        make_group_message("t1", range(1, side**2 + 1)),
        *(make_group_message("t2", triple) for triple in triples),
    ]
    # Each device forms its own cohort, so comparing the large group's cohorts pairwise is infeasible.
    result_df = circles.find_circles(make_messages_df(spark, messages), largest_group=2)
    assert rows(result_df.groupBy("circle_size", "companions").count()) == [
        (9, 4, side**2)
    ]


def test_connected_components_converge_on_long_chain(spark):
    chain = random.Random(6).sample(range(-500, 500), 600)
    edges = [*zip(chain, chain[1:]), (900, 901), (901, 900), (950, 950)]
    labels_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b"
    )
    assert dict(rows(labels_df)) == dict.fromkeys(chain, min(chain)) | {
        900: 900,
        901: 900,
    }


def test_lookup_join_salts_hot_keys_when_too_large_to_broadcast(
    spark, monkeypatch, session_option
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 50)
    session_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    session_option("spark.sql.adaptive.enabled", "false")
    join_key = when(col("id") < 4000, 7).when(col("id") >= 8000, col("id"))
    facts_df = spark.range(9000).withColumn("key", join_key)
    lookup_df = materialize(
        spark.range(8500).select(col("id").alias("key"), -col("id"))
    )

    joined_df = joins.join_lookup_table(facts_df, lookup_df, ["key"], spread_by=["id"])

    assert rows(joined_df) == rows(facts_df.join(lookup_df, "key", "left"))
    assert (
        max(count for _, count in rows(joined_df.groupBy(spark_partition_id()).count()))
        < 2500
    )


def test_cooccurrence_matches_brute_force_for_large_groups(spark):
    rng = random.Random(7)
    nationalities = [None, "", *(f"N{i}" for i in range(60))]
    groups = [
        rng.choices(nationalities, k=rng.choice([0, 1, 2, 3, 17, 90]))
        for _ in range(60)
    ]
    itemsets = [sorted(set(group) - {None}) for group in groups if set(group) - {None}]
    item_counts = Counter(name for itemset in itemsets for name in itemset)
    pair_counts = Counter(
        pair for itemset in itemsets for pair in itertools.combinations(itemset, 2)
    )

    messages_df = make_messages_df(
        spark, [(None, [(1, name, 1) for name in group]) for group in groups]
    )
    assert rows(compute_cooccurrence(messages_df)) == [
        (
            a,
            b,
            count,
            item_counts[a],
            item_counts[b],
            count * len(itemsets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), count in sorted(pair_counts.items())
    ]
