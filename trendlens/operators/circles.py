"""Find circles: connected components of devices that repeatedly co-occur.

Two devices share an edge if they co-occur in messages with at least two distinct ``time_text``
values. Pair generation is quadratic in group size, so only small groups are expanded into pairs.
Large groups (*crowds*) use two optimizations, neither of which changes the result:

* Devices that appear in exactly the same crowds form a *cohort*. They all have the same
  crowd-derived neighbours, so cohorts are compared instead of devices.
* A single co-occurrence creates no edge. A cohort's largest crowd, if seen at only one time, is
  therefore skipped in candidate generation and only checked for pairs found elsewhere.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from trendlens.functions.members import member_values
from trendlens.operators.cleaning import drop_null_rows
from trendlens.operators.graph import connected_components
from trendlens.operators.joins import join_lookup_table
from trendlens.sources.scratch import materialize

# Sentinel value reported by a tag that has lost its device ID.
PLACEHOLDER_DEVICE = 0

# Approximate maximum number of cohorts per side of a tile in a crowd's self-join.
TILE = 512


@dataclass(frozen=True)
class _CrowdIndex:
    """Mappings from each device to its ``cohort``, and from each cohort to its crowds."""

    cohorts: DataFrame
    attendance: DataFrame


def find_circles(messages: DataFrame, largest_group: int = 32) -> DataFrame:
    """Return each linked device's ``circle_id``, ``circle_size`` and degree (``companions``).

    A message with more than ``largest_group`` devices is a crowd. This affects only performance.
    """
    device_sets = materialize(_get_distinct_device_sets(messages))
    is_crowd = size("devices") > largest_group
    crowd_index = _build_crowd_index(device_sets.filter(is_crowd))
    cooccurrences = materialize(_find_cohort_cooccurrences(crowd_index))
    group_edges = _build_group_edges(
        device_sets.filter(~is_crowd), crowd_index, cooccurrences
    )
    edges = materialize(
        group_edges.union(_build_crowd_edges(crowd_index, cooccurrences))
    )

    circles = connected_components(edges, "device_id", "other").toDF(
        "device_id", "circle_id"
    )
    sizes = materialize(
        circles.groupBy("circle_id").agg(count("*").alias("circle_size"))
    )
    degrees = edges.groupBy("device_id").agg(F.sum("companions").alias("companions"))
    return (
        join_lookup_table(circles, sizes, ["circle_id"], spread_by=["device_id"])
        .join(degrees, "device_id")
        .select("device_id", "circle_id", "circle_size", "companions")
    )


def _aggregate_time_hash_range(low: str = "low", high: str = "high") -> list[Column]:
    """Aggregate the min and max ``time_text`` hash, which differ iff any two hashes differ."""
    return [F.min(low).alias("low"), F.max(high).alias("high")]


def _has_multiple_times() -> Column:
    return col("low") < col("high")


def _get_distinct_device_sets(messages: DataFrame) -> DataFrame:
    """Return the distinct sorted sets of ``devices``, each with its time hash range."""
    devices = array_remove(
        array_distinct(member_values("device_id")), PLACEHOLDER_DEVICE
    )
    return (
        drop_null_rows(messages, "time_text")
        .select(
            sort_array(devices).alias("devices"), xxhash64("time_text").alias("time")
        )
        .filter(size("devices") > 1)
        .groupBy("devices")
        .agg(*_aggregate_time_hash_range("time", "time"))
    )


def _build_crowd_index(device_sets: DataFrame) -> _CrowdIndex:
    crowd_key = struct(
        size("devices").alias("size"), md5(col("devices").cast("string")).alias("id")
    )
    crowd_devices = device_sets.withColumn("crowd", crowd_key).select(
        "crowd", "low", "high", explode("devices").alias("device_id")
    )
    # A device may be in too many crowds to collect, so identify the set by a 128-bit digest.
    digest = [bit_xor(xxhash64(lit(salt), "crowd.id")).alias(salt) for salt in "ab"]
    cohort_key = struct(F.max("crowd").alias("largest"), *digest)
    cohorts = materialize(
        crowd_devices.groupBy("device_id").agg(cohort_key.alias("cohort"))
    )
    crowd_cohorts = (
        join_lookup_table(crowd_devices, cohorts, ["device_id"], spread_by=["crowd"])
        .groupBy("crowd", "low", "high", "cohort")
        .agg(F.min("device_id").alias("leader"), count("*").alias("members"))
    )
    return _CrowdIndex(cohorts, materialize(crowd_cohorts))


def _find_cohort_cooccurrences(crowd_index: _CrowdIndex) -> DataFrame:
    """Generate candidate cohort pairs, including self-pairs, with their time hash ranges."""
    crowd_cohorts = crowd_index.attendance.filter(
        (col("crowd") != col("cohort.largest")) | _has_multiple_times()
    )
    num_tiles = ceil(col("crowd.size") / TILE)
    tile_id = pmod(col("cohort.a"), num_tiles)
    all_tile_ids = explode(sequence(lit(0), num_tiles - 1))
    left_df = crowd_cohorts.select(
        "*", tile_id.alias("row"), all_tile_ids.alias("column")
    )
    right_df = crowd_cohorts.select(
        "crowd",
        all_tile_ids.alias("row"),
        tile_id.alias("column"),
        *(col(name).alias(f"other_{name}") for name in ("cohort", "leader", "members")),
    )
    # The optimizer cannot estimate the tile fan-out, so force a sort-merge join over a broadcast.
    candidates = (
        left_df.join(right_df.hint("merge"), ["crowd", "row", "column"])
        .groupBy("cohort", "leader", "other_cohort", "other_leader", "other_members")
        .agg(*_aggregate_time_hash_range())
    )
    return _with_largest_crowd(candidates, crowd_index)


def _with_largest_crowd(pairs: DataFrame, crowd_index: _CrowdIndex) -> DataFrame:
    """Extend each pair's time hash range with the one skipped crowd its cohorts may share."""
    min_cohort = least("cohort", "other_cohort")
    max_cohort = greatest("cohort", "other_cohort")
    has_both_cohorts = col("cohort").isNotNull() & col("other_cohort").isNotNull()
    keyed_pairs = pairs.withColumns(
        {"crowd": min_cohort["largest"], "guest": when(has_both_cohorts, max_cohort)}
    )
    crowd_lookup = crowd_index.attendance.select("crowd", "cohort", "low", "high").toDF(
        "crowd", "guest", "guest_low", "guest_high"
    )
    return (
        join_lookup_table(
            keyed_pairs, crowd_lookup, ["crowd", "guest"], spread_by=pairs.columns
        )
        .withColumns(
            {"low": least("low", "guest_low"), "high": greatest("high", "guest_high")}
        )
        .select(*pairs.columns)
    )


def _build_crowd_edges(crowd_index: _CrowdIndex, cooccurrences: DataFrame) -> DataFrame:
    """Build sparse crowd edges that preserve connectivity, with full degrees in ``companions``."""
    cohort_edges = cooccurrences.filter(_has_multiple_times())
    degrees = cohort_edges.groupBy("cohort", "leader").agg(
        (F.sum("other_members") - 1).alias("companions")
    )
    leader_edges = (
        join_lookup_table(
            crowd_index.cohorts,
            materialize(degrees),
            ["cohort"],
            spread_by=["device_id"],
        )
        .filter(col("companions") > 0)
        .select("device_id", col("leader").alias("other"), "companions")
    )
    return leader_edges.union(cohort_edges.select("leader", "other_leader", lit(0)))


def _build_group_edges(
    groups: DataFrame, crowd_index: _CrowdIndex, cooccurrences: DataFrame
) -> DataFrame:
    """Build bidirectional edges for linked pairs that are not already linked by crowds alone."""
    pairs = materialize(_build_device_pairs(groups, crowd_index))
    join_keys = ["cohort", "other_cohort"]
    has_cohort = col("cohort").isNotNull()
    crowd_times = _materialize_crowd_times(
        pairs.filter(has_cohort).select(*join_keys).distinct(),
        crowd_index,
        cooccurrences,
    )
    pairs = join_lookup_table(
        pairs.filter(has_cohort),
        crowd_times,
        join_keys,
        ["device_id", "other"],
        rows_stored=True,
    ).unionByName(pairs.filter(~has_cohort), allowMissingColumns=True)

    is_linked = least("low", "any_low") < greatest("high", "any_high")
    has_no_crowd_edge = col("crowd_low").eqNullSafe(col("crowd_high"))
    both_directions = array(
        struct("device_id", "other"),
        struct(col("other").alias("device_id"), col("device_id").alias("other")),
    )
    edges = pairs.filter(is_linked & has_no_crowd_edge)
    return edges.select(inline(both_directions), lit(1).alias("companions"))


def _build_device_pairs(groups: DataFrame, crowd_index: _CrowdIndex) -> DataFrame:
    """Generate device pairs within each group, with their cohorts if both devices have one."""
    members = groups.select(
        md5(col("devices").cast("string")).alias("group"),
        "low",
        "high",
        explode("devices").alias("device_id"),
    )
    left, right = col("own"), col("other")
    has_both_cohorts = left.cohort.isNotNull() & right.cohort.isNotNull()
    return (
        join_lookup_table(
            members,
            crowd_index.cohorts,
            ["device_id"],
            spread_by=["group"],
            rows_stored=True,
        )
        .groupBy("group", "low", "high")
        .agg(sort_array(collect_list(struct("device_id", "cohort"))).alias("members"))
        .select("*", posexplode("members").alias("index", "own"))
        .withColumn(
            "other", explode(F.slice("members", col("index") + 2, size("members")))
        )
        .groupBy(
            left.device_id.alias("device_id"),
            right.device_id.alias("other"),
            when(has_both_cohorts, left.cohort).alias("cohort"),
            when(has_both_cohorts, right.cohort).alias("other_cohort"),
        )
        .agg(*_aggregate_time_hash_range())
    )


def _materialize_crowd_times(
    cohort_pairs: DataFrame, crowd_index: _CrowdIndex, cooccurrences: DataFrame
) -> DataFrame:
    """Materialize time hash ranges per pair: ``crowd_*`` for crowd edges, ``any_*`` for all crowds."""
    time_ranges = (
        cohort_pairs.join(cooccurrences, cohort_pairs.columns, "left")
        .select(*cohort_pairs.columns, "low", "high")
        .withColumns({"crowd_low": col("low"), "crowd_high": col("high")})
    )
    extended_ranges = _with_largest_crowd(time_ranges, crowd_index)
    return materialize(
        extended_ranges.withColumnsRenamed({"low": "any_low", "high": "any_high"})
    )
