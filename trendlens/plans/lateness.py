"""Jobs for tuning the watermark delay and measuring the resulting data loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlens.operators import lateness
from trendlens.plans import sql
from trendlens.sources.tables import read_table

_WITH_FRONTIER = f"""(
    SELECT *, max(epoch(event_time)) OVER (
        ORDER BY epoch_us(received_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier
    FROM {sql.OBSERVATIONS})"""


def watermark_delay_tradeoff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count observations dropped from some or all windows for delays from zero to one day."""
    return lateness.delay_tradeoff(read_table(spark, sf_dir, "observations"))


WATERMARK_DELAY_TRADEOFF_SQL = f"""
    SELECT delay_seconds, count(missed) AS observations,
           count(*) FILTER (missed BETWEEN 1 AND 5) AS partly_lost,
           count(*) FILTER (missed = 6) AS wholly_lost,
           coalesce(sum(missed), 0)::BIGINT AS windows_missed
    FROM (
        SELECT delay_seconds, CASE WHEN event_time IS NOT NULL THEN len([
            step FOR step IN range(1, 7)
            IF (floor(epoch(event_time) / 10) + step) * 10 <= frontier - delay_seconds
        ]) END AS missed
        FROM (SELECT unnest([0, 10, 60, 300, 1800, 3600, 86400]) AS delay_seconds)
        LEFT JOIN {_WITH_FRONTIER} ON true)
    GROUP BY delay_seconds"""


def watermark_bias_by_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare streaming and full-data averages where a five-minute watermark drops rows."""
    return lateness.watermark_bias(read_table(spark, sf_dir, "observations"))


WATERMARK_BIAS_BY_WINDOW_SQL = f"""
    SELECT nationality, {sql.bounds()}, count(*) AS observations, count(*) FILTER (missed) AS lost,
           {sql.mean()} AS full_avg_age, {sql.mean(where="NOT missed")} AS live_avg_age
    FROM (SELECT *, coalesce(s + 60 <= frontier - 300, false) AS missed
          FROM {sql.explode_windows(_WITH_FRONTIER)})
    GROUP BY nationality, s HAVING lost > 0"""


def approx_arrival_delay_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each day's median, 95th and 99th percentile of the arrival delay."""
    return lateness.summarize_daily_delays(read_table(spark, sf_dir, "observations"))


def faulty_clock_sightings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find devices whose event times indicate forward clock skew or a clock reset."""
    return lateness.find_faulty_clocks(read_table(spark, sf_dir, "observations"))


FAULTY_CLOCK_SIGHTINGS_SQL = f"""
    SELECT device_id, count(*) FILTER (micros > 0) AS ahead, count(*) FILTER (micros < 0) AS reset,
           max(micros / 1e6) FILTER (micros > 0) AS most_seconds_ahead,
           max(received_at) AS last_received
    FROM (SELECT *, date_diff('microsecond', received_at, event_time) AS micros
          FROM {sql.OBSERVATIONS})
    WHERE device_id IS NOT NULL
      AND event_time NOT BETWEEN received_at - INTERVAL 30 DAY AND received_at
    GROUP BY device_id"""
