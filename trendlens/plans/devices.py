"""Batch and streaming jobs for device-level analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlens.operators import devices
from trendlens.operators.ranking import top_movers
from trendlens.plans import sql
from trendlens.sources.scratch import new_scratch_path
from trendlens.sources.tables import read_committed, read_table
from trendlens.streaming import replay
from trendlens.streaming.devices import (
    VISITS_SCHEMA,
    append_visits,
    open_device_table,
    estimate_device_counts,
    upsert_last_seen,
)

_IDENTIFIED = f"(SELECT * FROM {sql.OBSERVATIONS} WHERE device_id IS NOT NULL)"


def device_weighted_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the moving average age, counting each device once per window."""
    return devices.compute_device_average(read_table(spark, sf_dir, "observations"))


DEVICE_WEIGHTED_AVERAGE_SQL = f"""
    SELECT nationality, {sql.bounds()}, count(*) AS devices, {sql.mean()} AS avg_age
    FROM (SELECT * FROM {sql.explode_windows(_IDENTIFIED)} WHERE age IS NOT NULL
          QUALIFY 1 = row_number() OVER (PARTITION BY nationality, s, device_id
                                         ORDER BY event_time DESC, age DESC))
    GROUP BY nationality, s"""


def well_supported_top_movers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank hourly changes for nationalities with at least five distinct devices in both windows."""
    changes_df = devices.compute_changes_with_min_devices(
        read_table(spark, sf_dir, "observations")
    )
    return top_movers(changes_df).select(
        "start_time",
        "end_time",
        "rank",
        "nationality",
        "prev_devices",
        "devices",
        "prev_avg_age",
        "avg_age",
        "percentage_increase",
    )


WELL_SUPPORTED_TOP_MOVERS_SQL = f"""
    WITH supported AS (
        SELECT nationality, s, {sql.bounds(3600)}, count(DISTINCT device_id) AS devices,
               {sql.mean()} AS avg_age
        FROM {sql.explode_windows(sql.OBSERVATIONS, 3600, 600)} WHERE age IS NOT NULL
        GROUP BY nationality, s HAVING devices >= 5),
    changes AS (
        SELECT c.*, p.devices AS prev_devices, p.avg_age AS prev_avg_age,
               {sql.percent_change("c.avg_age", "p.avg_age")} AS percentage_increase
        FROM supported c JOIN supported p ON c.nationality = p.nationality AND c.s = p.s + 600)
    SELECT start_time, end_time, rank, nationality, prev_devices, devices, prev_avg_age, avg_age,
           percentage_increase
    FROM {sql.select_top_three("changes")}"""


def frequent_devices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find devices that account for at least 0.1% of the observations with a device ID."""
    return devices.frequent(read_table(spark, sf_dir, "observations"))


FREQUENT_DEVICES_SQL = """
    SELECT device_id, count(*) AS observations FROM observations WHERE device_id IS NOT NULL
    GROUP BY device_id HAVING count(*) * 1000 >= (SELECT count(device_id) FROM observations)"""


def approx_weekly_distinct_devices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write daily device sketches per nationality, then estimate weekly distinct counts from them."""
    output_path = new_scratch_path(spark, "device-sketches")
    sketches_df = devices.build_daily_sketches(
        read_table(spark, sf_dir, "observations")
    )
    sketches_df.write.parquet(output_path)
    return devices.estimate_distinct_devices(
        read_committed(spark, output_path, sketches_df.schema)
    )


def device_attribute_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each device's nationality and age as tags are reassigned."""
    return devices.build_attribute_history(read_table(spark, sf_dir, "observations"))


DEVICE_ATTRIBUTE_HISTORY_SQL = f"""
    WITH states AS (
        SELECT * FROM {_IDENTIFIED} WHERE nationality IS NOT NULL AND age IS NOT NULL
        QUALIFY 1 = row_number() OVER (PARTITION BY device_id, event_time
                                       ORDER BY nationality DESC, age DESC)),
    flagged AS (
        SELECT *, coalesce(nationality <> lag(nationality) OVER w OR age <> lag(age) OVER w, true)
                  AS changed
        FROM states WINDOW w AS (PARTITION BY device_id ORDER BY event_time)),
    numbered AS (
        SELECT *, count(*) FILTER (changed) OVER (PARTITION BY device_id ORDER BY event_time)
                  AS version
        FROM flagged)
    SELECT device_id, version, nationality, age, min(event_time) AS valid_from,
           lead(min(event_time)) OVER (PARTITION BY device_id ORDER BY version) AS valid_to,
           count(*) AS sightings
    FROM numbered GROUP BY device_id, version, nationality, age"""


def stream_device_visits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize observations by device with a 10-minute inactivity gap, and write closed visits."""
    scratch_dir = new_scratch_path(spark, "visits")
    source = replay.Backlog(spark, sf_dir, "observations")
    source.play(
        append_visits(
            source.stream(), f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"
        )
    )
    return read_committed(spark, f"{scratch_dir}/table", VISITS_SCHEMA)


STREAM_DEVICE_VISITS_SQL = f"""
    WITH instants AS (
        SELECT device_id, event_time, count(*) AS n,
               event_time - INTERVAL 10 MINUTE
                   > lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time) AS returned
        FROM {_IDENTIFIED} GROUP BY device_id, event_time)
    SELECT device_id, min(event_time) AS first_seen, max(event_time) AS last_seen,
           sum(n)::BIGINT AS observations
    FROM (SELECT *, count(*) FILTER (returned) OVER (PARTITION BY device_id ORDER BY event_time)
                    AS visit
          FROM instants)
    GROUP BY device_id, visit
    HAVING last_seen <= (SELECT max(event_time) - INTERVAL 15 MINUTE FROM instants)"""


def stream_device_last_seen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert each device's latest observation into a table across micro-batches and restarts."""
    scratch_dir = new_scratch_path(spark, "devices")
    source = replay.Replay(
        replay.split_by_time_slices(read_table(spark, sf_dir, "observations"), 3)
    )
    table = open_device_table(spark, f"{scratch_dir}/table")
    source.play_with_restarts(
        upsert_last_seen(source.stream(), table, f"{scratch_dir}/checkpoint")
    )
    return table.read().drop("received_at")


STREAM_DEVICE_LAST_SEEN_SQL = f"""
    SELECT device_id, min(event_time) OVER (PARTITION BY device_id) AS first_seen,
           event_time AS last_seen, count(*) OVER (PARTITION BY device_id) AS observations,
           nationality, age
    FROM {_IDENTIFIED}
    QUALIFY 1 = row_number() OVER (PARTITION BY device_id ORDER BY event_time DESC,
        received_at DESC, nationality DESC NULLS LAST, age DESC NULLS LAST)"""


def stream_approx_head_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the approximate distinct device count of each closed 1-hour window, every ten minutes."""
    source = replay.Backlog(spark, sf_dir, "observations")
    return replay.capture_stream_output(
        estimate_device_counts(source.stream()), source.play
    )
