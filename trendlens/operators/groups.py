"""Group composition and nationality co-occurrence metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from trendlens.functions.members import list_size, list_sum, member_values
from trendlens.functions.times import utc_date
from trendlens.operators.cleaning import drop_null_rows
from trendlens.operators.messages import with_event_time
from trendlens.sources.scratch import materialize

# Limit fan-out: each row pairs at most this many of a group's nationalities with the rest.
_STRIP_WIDTH = 16


def average_member_and_companion_ages(messages: DataFrame) -> DataFrame:
    """Compute the daily average age of each nationality's members, their companions, and both.

    Each member contributes to its own nationality's totals, and each group contributes once to
    every nationality it contains. Companion totals are group totals minus member totals.
    """

    def build_entry(
        nationality: Column, whole_group: bool, age_count: Column, age_sum: Column
    ) -> Column:
        return struct(
            nationality.alias("nationality"),
            lit(whole_group).alias("whole_group"),
            age_count.cast("bigint").alias("count"),
            age_sum.cast("bigint").alias("sum"),
        )

    def sum_entries(column_name: str, whole_group: bool) -> Column:
        return coalesce(
            F.sum(when(col("whole_group") == whole_group, col(column_name))), lit(0)
        )

    member_entries = transform(
        "participants",
        lambda m: build_entry(m["nationality"], False, m["age"].isNotNull(), m["age"]),
    )
    group_entries = transform(
        _distinct_nationalities(),
        lambda nationality: build_entry(nationality, True, col("ages"), col("age_sum")),
    )
    member_sum = sum_entries("sum", False)
    member_count = sum_entries("count", False)
    group_sum = sum_entries("sum", True)
    group_count = sum_entries("count", True)
    ages = member_values("age")
    entries = (
        _with_day(messages)
        .withColumns({"ages": size(ages), "age_sum": list_sum(ages)})
        .select("day", inline(concat(member_entries, group_entries)))
    )
    return (
        drop_null_rows(entries, "nationality")
        .groupBy("day", "nationality")
        .agg(
            count_if("whole_group").alias("messages"),
            try_divide(member_sum, member_count).alias("member_avg_age"),
            try_divide(group_sum - member_sum, group_count - member_count).alias(
                "companion_avg_age"
            ),
            try_divide(group_sum, group_count).alias("group_avg_age"),
        )
    )


def summarize_daily_composition(messages: DataFrame) -> DataFrame:
    """Summarize message counts, mixed-nationality counts and ages by day and group size."""
    ages = col("ages")
    age_range = array_max(ages).cast("bigint") - array_min(ages)
    return (
        _with_day(messages)
        .withColumn("ages", member_values("age"))
        .groupBy("day", list_size(array_compact("participants")).alias("group_size"))
        .agg(
            count("*").alias("messages"),
            count_if(size(_distinct_nationalities()) > 1).alias("mixed"),
            try_divide(F.sum(list_sum(ages)), F.sum(size(ages))).alias("avg_age"),
            avg(when(size(ages) > 1, age_range)).alias("avg_age_range"),
        )
    )


def compute_cooccurrence(messages: DataFrame) -> DataFrame:
    """Count the messages in which each pair of nationalities co-occurs, and compute its ``lift``.

    Messages are pre-aggregated by their set of nationalities, so pairs are generated once per
    distinct set. Large sets are split into slices to spread pair generation across tasks.
    """
    nationalities = col("names")
    tail = col("tail")
    offsets = when(
        size(nationalities) > 0,
        sequence(lit(1), size(nationalities), lit(_STRIP_WIDTH)),
    )
    slice_counts = materialize(
        messages.select(sort_array(_distinct_nationalities()).alias("names"))
        .withColumn("offset", explode(offsets))
        .groupBy(F.slice(nationalities, "offset", size(nationalities)).alias("tail"))
        .agg(
            count("*").alias("messages"),
            count_if(col("offset") == 1).alias("whole_sets"),
        )
    )
    total_messages = slice_counts.select(F.sum("whole_sets")).scalar()
    exploded_slices = slice_counts.select(
        tail,
        "messages",
        posexplode(F.slice(tail, 1, _STRIP_WIDTH)).alias("index", "name"),
    )
    nationality_counts = exploded_slices.groupBy("name").agg(F.sum("messages"))
    pair_counts = (
        exploded_slices.withColumn(
            "other", explode(F.slice(tail, col("index") + 2, size(tail)))
        )
        .groupBy(
            col("name").alias("nationality_a"), col("other").alias("nationality_b")
        )
        .agg(F.sum("messages").alias("together"))
    )
    count_product = col("messages_a").cast("double") * col("messages_b")
    return (
        pair_counts.join(
            nationality_counts.toDF("nationality_a", "messages_a"), "nationality_a"
        )
        .join(nationality_counts.toDF("nationality_b", "messages_b"), "nationality_b")
        .select(
            "nationality_a", "nationality_b", "together", "messages_a", "messages_b"
        )
        .withColumn(
            "lift", col("together").cast("double") * total_messages / count_product
        )
    )


def _distinct_nationalities() -> Column:
    return array_distinct(member_values("nationality"))


def _with_day(messages: DataFrame) -> DataFrame:
    timestamped_messages = drop_null_rows(with_event_time(messages), "event_time")
    return timestamped_messages.withColumn("day", utc_date("event_time"))
