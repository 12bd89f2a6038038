"""Jobs that analyze group composition and co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlens.operators import circles, groups
from trendlens.plans import sql
from trendlens.sources.tables import read_table


def member_versus_group_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the daily average age of each nationality's members, companions and whole groups."""
    return groups.average_member_and_companion_ages(
        read_table(spark, sf_dir, "messages")
    )


MEMBER_VERSUS_GROUP_AVERAGE_SQL = f"""
    SELECT event_time::DATE AS day, nationality, count(DISTINCT message_id) AS messages,
           {sql.mean(where="own_nationality = nationality")} AS member_avg_age,
           {sql.mean(where="own_nationality IS DISTINCT FROM nationality")} AS companion_avg_age,
           {sql.mean()} AS group_avg_age
    FROM {sql.GROUP_MEMBERS} WHERE event_time IS NOT NULL GROUP BY day, nationality"""


def group_composition_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count groups by day and size, with nationality mix and age statistics."""
    return groups.summarize_daily_composition(read_table(spark, sf_dir, "messages"))


GROUP_COMPOSITION_BY_DAY_SQL = f"""
    WITH profiles AS (
        SELECT message_id, count(DISTINCT nationality) AS nationalities, sum(age) AS age_sum,
               count(age) AS ages, max(age)::BIGINT - min(age) AS age_range
        FROM {sql.MEMBERS} GROUP BY message_id)
    SELECT event_time::DATE AS day,
           coalesce(len([p FOR p IN participants IF p IS NOT NULL]), 0)::INT AS group_size,
           count(*) AS messages, count(*) FILTER (nationalities > 1) AS mixed,
           sum(age_sum)::DOUBLE / nullif(sum(ages), 0) AS avg_age,
           {sql.mean("age_range", "ages > 1")} AS avg_age_range
    FROM {sql.MESSAGES} LEFT JOIN profiles USING (message_id)
    WHERE event_time IS NOT NULL GROUP BY day, group_size"""


def nationality_cooccurrence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the co-occurrence count and lift for each pair of nationalities sharing a group."""
    return groups.compute_cooccurrence(read_table(spark, sf_dir, "messages"))


NATIONALITY_COOCCURRENCE_SQL = f"""
    WITH present AS (
        SELECT message_id, nationality, count(*) OVER (PARTITION BY nationality) AS n
        FROM {sql.MEMBERS} WHERE nationality IS NOT NULL GROUP BY message_id, nationality)
    SELECT a.nationality AS nationality_a, b.nationality AS nationality_b, count(*) AS together,
           a.n AS messages_a, b.n AS messages_b,
           count(*) * (SELECT count(DISTINCT message_id) FROM present) / (a.n * b.n) AS lift
    FROM present a JOIN present b ON a.message_id = b.message_id AND a.nationality < b.nationality
    GROUP BY a.nationality, b.nationality, a.n, b.n"""


def companion_circles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign stable IDs to connected components of devices that repeatedly co-occur."""
    return circles.find_circles(read_table(spark, sf_dir, "messages"))
