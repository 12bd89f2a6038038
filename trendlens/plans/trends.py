"""Age trend queries by nationality that provide context for moving average changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlens.operators import correlation, distributions, series, shares
from trendlens.plans import sql
from trendlens.sources.tables import read_table

_AGED = f"(SELECT * FROM {sql.OBSERVATIONS} WHERE age IS NOT NULL)"

_HOURLY = f"""(
    SELECT nationality, date_trunc('hour', event_time) AS hour_start, {sql.mean()} AS avg_age,
           sum(age) AS age_sum, count(*) AS ages
    FROM {_AGED} WHERE nationality IS NOT NULL GROUP BY nationality, hour_start)"""


def nationality_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the gaps in each moving average series, which the change table does not report."""
    return series.gaps(read_table(spark, sf_dir, "observations"))


NATIONALITY_GAPS_SQL = f"""
    SELECT nationality, lag(start_time) OVER series AS prev_start_time, start_time,
           date_diff('second', prev_start_time, start_time) // 10 - 1 AS empty_windows,
           lag(avg_age) OVER series AS prev_avg_age, avg_age,
           {sql.percent_change("avg_age", "prev_avg_age")} AS percentage_increase
    FROM {sql.average_by_window(sql.explode_windows(sql.OBSERVATIONS))} WHERE nationality IS NOT NULL
    WINDOW series AS (PARTITION BY nationality ORDER BY start_time)
    QUALIFY empty_windows > 0"""


def smoothed_age_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exponentially smooth each nationality's average age with a one-minute half-life."""
    return series.smooth(read_table(spark, sf_dir, "observations"))


SMOOTHED_AGE_SERIES_SQL = f"""
    WITH RECURSIVE slots AS (
        SELECT nationality, floor(epoch(event_time) / 10)::BIGINT * 10 AS s,
               {sql.mean()} AS avg_age
        FROM {_AGED} WHERE nationality IS NOT NULL GROUP BY nationality, s),
    steps AS MATERIALIZED (
        SELECT *, s - lag(s) OVER (PARTITION BY nationality ORDER BY s) AS d FROM slots),
    smoothed AS (
        SELECT nationality, s, avg_age, avg_age AS level FROM steps WHERE d IS NULL OR d > 600
        UNION ALL
        SELECT c.nationality, c.s, c.avg_age,
               pow(0.5, d / 60) * p.level + (1 - pow(0.5, d / 60)) * c.avg_age
        FROM smoothed p JOIN steps c ON c.nationality = p.nationality AND c.s - d = p.s
        WHERE d <= 600)
    SELECT nationality, {sql.epoch_to_timestamp("s")} AS slot_start, avg_age, level AS smoothed_age FROM smoothed"""


def change_against_usual(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each hourly average age with the baseline for that hour over the past week."""
    return series.compare_to_hourly_baseline(read_table(spark, sf_dir, "observations"))


CHANGE_AGAINST_USUAL_SQL = f"""
    SELECT c.nationality, c.hour_start, c.avg_age, count(p.ages)::INT AS baseline_days,
           sum(p.age_sum)::DOUBLE / sum(p.ages) AS usual_avg_age,
           {sql.percent_change("c.avg_age", "usual_avg_age")} AS percentage_increase
    FROM {_HOURLY} c LEFT JOIN {_HOURLY} p
      ON c.nationality = p.nationality AND hour(c.hour_start) = hour(p.hour_start)
     AND p.hour_start BETWEEN c.hour_start - INTERVAL 7 DAY AND c.hour_start - INTERVAL 1 DAY
    GROUP BY c.nationality, c.hour_start, c.avg_age"""


def weekly_age_trend_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a linear regression of age on time for each nationality and week."""
    return series.fit_weekly_trend(read_table(spark, sf_dir, "observations"))


WEEKLY_AGE_TREND_FIT_SQL = f"""
    SELECT nationality, week_start, count(*) AS observations, regr_slope(age, x) AS slope,
           regr_intercept(age, x) AS intercept,
           CASE WHEN min(age) < max(age) THEN regr_r2(age, x) END AS r_squared
    FROM (SELECT *, date_trunc('week', event_time)::DATE AS week_start,
                 (epoch_us(event_time) - epoch_us(week_start)) / 86400e6 AS x
          FROM {sql.OBSERVATIONS} WHERE nationality IS NOT NULL AND age BETWEEN 0 AND 120)
    GROUP BY nationality, week_start HAVING count(DISTINCT event_time::DATE) >= 2"""


def nationality_share_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track each nationality's observation share over one-hour windows with a ten-minute slide."""
    return shares.share_changes(read_table(spark, sf_dir, "observations"))


NATIONALITY_SHARE_CHANGE_SQL = f"""
    WITH counts AS (
        SELECT nationality, s, count(*) AS n FROM {sql.explode_windows(sql.OBSERVATIONS, 3600, 600)}
        WHERE nationality IS NOT NULL GROUP BY nationality, s),
    pairs AS (
        SELECT nationality, s, coalesce(p, 0) AS p, coalesce(n, 0) AS n
        FROM counts FULL JOIN (SELECT nationality, s + 600 AS s, n AS p FROM counts)
        USING (nationality, s))
    SELECT nationality, {sql.bounds(3600)}, p AS prev_observations, n AS observations,
           p / nullif(sum(p) OVER (PARTITION BY s), 0) AS prev_share,
           n / nullif(sum(n) OVER (PARTITION BY s), 0) AS share,
           CASE WHEN p = 0 THEN 'appeared' WHEN n = 0 THEN 'vanished' ELSE 'stayed' END AS status
    FROM pairs"""


def overall_change_attribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decompose the daily change in overall average age into age and mix effects by nationality."""
    return shares.attribute_daily_change(read_table(spark, sf_dir, "observations"))


OVERALL_CHANGE_ATTRIBUTION_SQL = f"""
    WITH days AS (
        SELECT event_time::DATE AS day, count(*) AS n, {sql.mean()} AS overall
        FROM {_AGED} GROUP BY day),
    parts AS (
        SELECT day, nationality, count(*) / any_value(n) AS part, {sql.mean()} AS age
        FROM {_AGED} JOIN days ON day = event_time::DATE GROUP BY day, nationality),
    pairs AS (
        SELECT coalesce(c.day, p.day + 1) AS day,
               coalesce(c.nationality, p.nationality) AS nationality,
               coalesce(p.part, 0) AS prev_share, coalesce(c.part, 0) AS share,
               coalesce(c.age, p.age) AS age, coalesce(p.age, c.age) AS prev_age
        FROM parts c FULL JOIN parts p
          ON c.day = p.day + 1 AND c.nationality IS NOT DISTINCT FROM p.nationality)
    SELECT pairs.day, nationality, prev_share, share, share * (age - prev_age) AS age_effect,
           (share - prev_share) * (prev_age - overall) AS mix_effect
    FROM pairs JOIN days ON days.day = pairs.day - 1
    WHERE pairs.day IN (SELECT day FROM days)"""


def nationality_trend_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the correlation of hourly average ages for each pair of nationalities."""
    return correlation.correlate_hourly_ages(read_table(spark, sf_dir, "observations"))


NATIONALITY_TREND_CORRELATION_SQL = f"""
    SELECT a.nationality AS nationality_a, b.nationality AS nationality_b, count(*) AS hours,
           CASE WHEN min(a.avg_age) < max(a.avg_age) AND min(b.avg_age) < max(b.avg_age)
                THEN corr(a.avg_age, b.avg_age) END AS correlation
    FROM {_HOURLY} a JOIN {_HOURLY} b
      ON a.hour_start = b.hour_start AND a.nationality < b.nationality
    GROUP BY a.nationality, b.nationality HAVING count(*) >= 12"""


def moving_age_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute min, max, median and stddev of age per nationality over sliding one-hour windows."""
    return distributions.compute_age_statistics(
        read_table(spark, sf_dir, "observations")
    )


MOVING_AGE_STATISTICS_SQL = f"""
    SELECT nationality, {sql.bounds(3600)}, count(*) AS ages, min(age) AS min_age,
           max(age) AS max_age, median(age::DOUBLE) AS median_age, stddev_samp(age) AS stddev_age
    FROM {sql.explode_windows(_AGED, 3600, 600)} GROUP BY nationality, s"""


def approx_age_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 10th, 50th and 90th age percentiles per nationality over seven-day windows."""
    return distributions.compute_age_percentiles(
        read_table(spark, sf_dir, "observations")
    )


APPROX_AGE_QUANTILES_SQL = f"""
    SELECT nationality, {sql.bounds(604800)}, ages, sorted[(ages + 9) // 10] AS p10,
           sorted[(ages + 1) // 2] AS p50, sorted[(9 * ages + 9) // 10] AS p90
    FROM (SELECT nationality, s, count(*) AS ages, list(age ORDER BY age) AS sorted
          FROM {sql.explode_windows(_AGED, 604800, 86400)} GROUP BY nationality, s)"""
