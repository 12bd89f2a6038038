"""Batch jobs for moving averages, window-over-window changes and top movers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from trendlens.functions.ratios import is_finite
from trendlens.functions.windows import WEEK_WINDOWS
from trendlens.operators import deployments
from trendlens.operators.averages import moving_average, roll_up_ages, window_changes
from trendlens.operators.cleaning import clean_observations
from trendlens.operators.messages import GROUP_AGE, group_memberships
from trendlens.operators.ranking import leaderboard, top_movers
from trendlens.operators.totals import AGE, Measure, preaggregate_by_pane
from trendlens.plans import sql
from trendlens.sources.scratch import new_scratch_path
from trendlens.sources.tables import read_committed, read_table

_WEEK = (604800, 86400)


def _build_weekly_leaderboard(rows: DataFrame, measure: Measure) -> DataFrame:
    return top_movers(
        window_changes(rows, WEEK_WINDOWS, measure), key=measure.key
    ).select(
        "start_time",
        "end_time",
        "rank",
        measure.key,
        f"prev_{measure.average}",
        measure.average,
        "percentage_increase",
    )


def moving_average_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the average age per nationality over 1-minute windows sliding every ten seconds."""
    return moving_average(read_table(spark, sf_dir, "observations")).drop("values")


MOVING_AVERAGE_AGE_SQL = sql.average_by_window(sql.explode_windows(sql.OBSERVATIONS))


def cleaned_moving_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the moving average after normalization, placeholder removal and deduplication."""
    cleaned_df = clean_observations(read_table(spark, sf_dir, "observations"))
    return moving_average(cleaned_df).drop("values")


# DuckDB's case mapping is one-to-one, so the sharp s must be replaced with SS explicitly.
_CLEANED = rf"""(
    SELECT * FROM (
        SELECT DISTINCT event_time, device_id, age,
               upper(replace(trim(nationality, E' \t\r\n'), 'ß', 'SS')) AS nationality
        FROM {sql.OBSERVATIONS} WHERE age BETWEEN 0 AND 120)
    WHERE nationality <> '')"""
CLEANED_MOVING_AVERAGE_SQL = sql.average_by_window(sql.explode_windows(_CLEANED))


def group_membership_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the moving average age of all members of the groups containing each nationality."""
    memberships_df = group_memberships(read_table(spark, sf_dir, "messages"))
    averages_df = moving_average(memberships_df, measure=GROUP_AGE)
    return averages_df.withColumnsRenamed(
        {"observations": "messages", "values": "ages"}
    )


GROUP_MEMBERSHIP_AVERAGE_SQL = f"""
    SELECT nationality, {sql.bounds()}, count(DISTINCT message_id) AS messages,
           count(age) AS ages, {sql.mean()} AS avg_age
    FROM {sql.explode_windows(sql.GROUP_MEMBERS)} GROUP BY nationality, s"""


def window_over_window_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each 1-minute average with the one ten seconds earlier."""
    return window_changes(read_table(spark, sf_dir, "observations"))


WINDOW_OVER_WINDOW_CHANGE_SQL = sql.changes(sql.explode_windows(sql.OBSERVATIONS))


def day_over_day_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each 1-minute average with that of the same minute a day earlier."""
    return window_changes(read_table(spark, sf_dir, "observations"), offset="1 day")


DAY_OVER_DAY_CHANGE_SQL = sql.changes(
    sql.explode_windows(sql.OBSERVATIONS), offset=86400
)


def specified_top_movers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank day-over-day increases in group average age over all messages, including late data."""
    memberships_df = group_memberships(read_table(spark, sf_dir, "messages"))
    return leaderboard(
        window_changes(memberships_df, measure=GROUP_AGE, offset="1 day")
    )


SPECIFIED_TOP_MOVERS_SQL = f"""
    SELECT {sql.WINDOW_BOUND_COLUMNS}, nationality, rank, percentage_increase
    FROM {sql.select_top_three(sql.changes(sql.explode_windows(sql.GROUP_MEMBERS), offset=86400))}"""


def weekly_top_movers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each day's top three nationalities by percentage increase in 7-day average age."""
    return _build_weekly_leaderboard(read_table(spark, sf_dir, "observations"), AGE)


WEEKLY_TOP_MOVERS_SQL = f"""
    SELECT start_time, end_time, rank, nationality, prev_avg_age, avg_age, percentage_increase
    FROM {sql.select_top_three(sql.changes(sql.explode_windows(sql.OBSERVATIONS, *_WEEK), *_WEEK))}"""


def nation_value_top_movers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each day's top three nations by percentage increase in 7-day average event value.

    Events are pre-aggregated by user and day so that high-volume users cannot skew the joins.
    """
    cents = F.round(col("value") * 100)
    finite_cents = when(is_finite(cents), cents)
    events_df = read_table(spark, sf_dir, "events").withColumn("cents", finite_cents)
    daily_totals_df = (
        preaggregate_by_pane(
            events_df, WEEK_WINDOWS.pane, Measure("cents", "user_id", "ts")
        )
        .join(read_table(spark, sf_dir, "customer"), col("user_id") == col("c_custkey"))
        .join(
            read_table(spark, sf_dir, "nation"),
            col("c_nationkey") == col("n_nationkey"),
        )
        .withColumnRenamed("n_name", "nation")
    )
    return _build_weekly_leaderboard(
        daily_totals_df, Measure("cents", "nation", "ts", count="count")
    )


# The shared SQL averages a column named age for each nationality, hence the aliases.
_NATION_EVENTS = """(
    SELECT ts AS event_time, n_name AS nationality,
           CASE WHEN isfinite(value * 100) THEN round(value * 100) END AS age
    FROM events JOIN customer ON user_id = c_custkey JOIN nation ON c_nationkey = n_nationkey)"""
NATION_VALUE_TOP_MOVERS_SQL = f"""
    SELECT start_time, end_time, rank, nationality AS nation, prev_avg_age AS prev_avg_cents,
           avg_age AS avg_cents, percentage_increase
    FROM {sql.select_top_three(sql.changes(sql.explode_windows(_NATION_EVENTS, *_WEEK), *_WEEK))}"""


def changes_for_each_setting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute window changes for each deployment with valid settings, and report invalid ones."""
    validated_df = deployments.validate_settings(
        read_table(spark, sf_dir, "run_settings")
    )
    deployments.report_rejected_settings(
        validated_df, new_scratch_path(spark, "results")
    )
    return deployments.compute_changes_by_setting(
        read_table(spark, sf_dir, "observations"), validated_df
    )


def _duration_seconds_sql(text: str) -> str:
    pattern = "'^ *([0-9]+) +(second|minute|hour|day|week)s? *$'"
    return f"""try_cast(regexp_extract(lower({text}), {pattern}, 1) AS BIGINT)
        * CASE regexp_extract(lower({text}), {pattern}, 2) WHEN 'second' THEN 1
          WHEN 'minute' THEN 60 WHEN 'hour' THEN 3600 WHEN 'day' THEN 86400 ELSE 604800 END"""


CHANGES_FOR_EACH_SETTING_SQL = f"""
    WITH valid AS (
        SELECT setting_id, {_duration_seconds_sql("window_duration")} AS span,
               {_duration_seconds_sql("slide_duration")} AS slide
        FROM run_settings
        WHERE {_duration_seconds_sql("watermark_duration")} IS NOT NULL
          AND output_format IN ('parquet', 'console') AND 0 < slide AND slide <= span),
    copies AS (
        SELECT *, unnest((SELECT list(valid) FROM valid), recursive := true)
        FROM {sql.OBSERVATIONS}),
    averages AS (
        SELECT setting_id, nationality, s, slide, {sql.bounds("span")}, {sql.mean()} AS avg_age
        FROM {sql.explode_windows("copies", "span", "slide")}
        GROUP BY setting_id, nationality, s, span, slide)
    SELECT c.setting_id, c.nationality, p.start_time AS prev_start_time,
           p.end_time AS prev_end_time, p.avg_age AS prev_avg_age, c.start_time, c.end_time,
           c.avg_age, {sql.percent_change("c.avg_age", "p.avg_age")} AS percentage_increase
    FROM averages c JOIN averages p
      ON c.setting_id = p.setting_id AND c.nationality = p.nationality AND c.s = p.s + p.slide"""


def roll_up_age_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write age rollups at minute, hour and day grain, for deriving averages over longer periods."""
    output_path = new_scratch_path(spark, "age-totals")
    totals_df = roll_up_ages(read_table(spark, sf_dir, "observations"))
    totals_df.write.partitionBy("grain").parquet(output_path)
    return read_committed(spark, output_path, totals_df.schema)


ROLL_UP_AGE_TOTALS_SQL = f"""
    SELECT grain, bucket_start, grouping(nationality) = 1 AS overall, nationality,
           count(*) AS observations, count(age) AS ages,
           coalesce(sum(age), 0)::BIGINT AS age_sum, {sql.mean()} AS avg_age
    FROM (SELECT *, date_trunc(grain, event_time) AS bucket_start
          FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM {sql.OBSERVATIONS}))
    GROUP BY grain, bucket_start, ROLLUP (nationality)"""
