"""Reporting and maintenance jobs for the stored change table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import month, year

from trendlens import reports
from trendlens.functions.times import utc_date
from trendlens.operators import history, maintenance, ranking
from trendlens.operators.cleaning import deduplicate_changes
from trendlens.operators.lateness import is_late
from trendlens.plans import sql
from trendlens.sources.scratch import new_scratch_path
from trendlens.sources.tables import (
    read_file_tree,
    read_period,
    read_table,
    stream_table,
)
from trendlens.streaming.sinks import to_daily_table

REPORT_SINCE = datetime(2024, 1, 29, 3, 13, tzinfo=timezone.utc)
REPORT_UNTIL = datetime(2024, 1, 31, 0, 1, tzinfo=timezone.utc)


def _changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return deduplicate_changes(read_table(spark, sf_dir, "stored_changes"))


def _build_leaderboards(
    spark: SparkSession, sf_dir: str, bucket: str | None = None
) -> DataFrame:
    changes_df = read_table(spark, sf_dir, "stored_changes")
    return ranking.top_movers(changes_df, bucket=bucket, may_repeat=True)


def moving_average_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the changes partitioned by year and month, then export them all in time order."""
    base_dir = new_scratch_path(spark, "report")
    start_date = utc_date("start_time")
    changes_df = read_table(spark, sf_dir, "stored_changes")
    dated_df = changes_df.withColumns(
        {"year": year(start_date), "month": month(start_date)}
    )
    dated_df.write.partitionBy("year", "month").parquet(f"{base_dir}/output")
    archive_df = read_file_tree(spark, f"{base_dir}/output")
    return reports.write_moving_average_report(
        archive_df, f"{base_dir}/results", numbered=True
    ).rows


MOVING_AVERAGE_REPORT_SQL = f"""
    SELECT row_number() OVER (ORDER BY prev_start_time, start_time, nationality) AS line_no, *
    FROM {sql.STORED_CHANGES}"""


def top_nationalities_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the top three nationalities by stored change for each 10-second bucket."""
    changes_df = read_table(spark, sf_dir, "stored_changes")
    return reports.write_top_nationalities_report(
        changes_df, new_scratch_path(spark, "results")
    ).rows


TOP_NATIONALITIES_REPORT_SQL = f"""
    SELECT {sql.WINDOW_BOUND_COLUMNS}, nationality, rank
    FROM {sql.select_top_three(sql.DISTINCT_CHANGES, "floor(epoch(start_time) / 10)")}"""


def time_range_reports(
    spark: SparkSession,
    sf_dir: str,
    since: datetime = REPORT_SINCE,
    until: datetime = REPORT_UNTIL,
) -> DataFrame:
    """Stream the changes into a day-partitioned table and write both reports for a time range.

    Returns the moving average report rows, left-joined to their top nationalities report rank.
    """
    base_dir = new_scratch_path(spark, "period")
    table_path = f"{base_dir}/table"
    results_path = f"{base_dir}/results"
    stream_df = stream_table(spark, sf_dir, "stored_changes")
    to_daily_table(stream_df, table_path, f"{base_dir}/checkpoint").catch_up()
    changes_df = read_period(spark, table_path, since, until)
    report_df = reports.write_moving_average_report(
        changes_df, results_path, numbered=True
    ).rows
    join_keys = ["nationality", "start_time"]
    ranks_df = reports.write_top_nationalities_report(
        changes_df, results_path
    ).rows.select(*join_keys, "rank")
    return report_df.join(ranks_df, join_keys, "left").select(
        *report_df.columns, "rank"
    )


TIME_RANGE_REPORTS_SQL = f"""
    WITH chosen AS (
        SELECT * FROM {sql.STORED_CHANGES}
        WHERE start_time >= '{REPORT_SINCE:%F %T}' AND start_time < '{REPORT_UNTIL:%F %T}'),
    ranks AS (
        SELECT nationality, start_time, rank
        FROM {sql.select_top_three("(SELECT DISTINCT * FROM chosen)", "floor(epoch(start_time) / 10)")})
    SELECT row_number() OVER (ORDER BY prev_start_time, start_time, nationality) AS line_no,
           chosen.*, rank
    FROM chosen LEFT JOIN ranks USING (nationality, start_time)"""


def daily_top_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three highest stored percentage changes for each UTC day."""
    return _build_leaderboards(spark, sf_dir, bucket="1 day").select(
        utc_date("start_time").alias("day"),
        "rank",
        "nationality",
        "start_time",
        "end_time",
        "percentage_increase",
    )


DAILY_TOP_CHANGES_SQL = f"""
    SELECT start_time::DATE AS day, rank, nationality, start_time, end_time, percentage_increase
    FROM {sql.select_top_three(sql.DISTINCT_CHANGES, "start_time::DATE")}"""


def top_risers_and_fallers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each window's three largest increases and decreases, including ties."""
    return ranking.rank_risers_and_fallers(_changes(spark, sf_dir))


TOP_RISERS_AND_FALLERS_SQL = f"""
    SELECT start_time, end_time, if(percentage_increase > 0, 'up', 'down') AS direction,
           rank() OVER (PARTITION BY start_time, percentage_increase > 0
                        ORDER BY abs(percentage_increase) DESC)::INT AS rank,
           nationality, percentage_increase
    FROM {sql.DISTINCT_CHANGES}
    WHERE percentage_increase <> 0 AND NOT isnan(percentage_increase) QUALIFY rank <= 3"""


def leaderboard_rank_moves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute rank changes between each top-three leaderboard and the one ten seconds earlier."""
    return ranking.compute_rank_changes(_build_leaderboards(spark, sf_dir))


LEADERBOARD_RANK_MOVES_SQL = f"""
    WITH boards AS {sql.select_top_three(sql.DISTINCT_CHANGES)},
    earlier AS (
        SELECT start_time + INTERVAL 10 SECOND AS start_time, nationality, rank AS prev_rank
        FROM boards)
    SELECT start_time, nationality, prev_rank, rank,
           CASE WHEN prev_rank IS NULL THEN 'entered' WHEN rank IS NULL THEN 'left'
                WHEN rank < prev_rank THEN 'up' WHEN rank > prev_rank THEN 'down'
                ELSE 'same' END AS move
    FROM boards FULL JOIN earlier USING (start_time, nationality)
    WHERE start_time IN (SELECT start_time FROM boards)"""


def leaderboard_standings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each nationality's monthly rank counts and longest leaderboard streak."""
    return ranking.compute_monthly_standings(_build_leaderboards(spark, sf_dir))


def _consecutive_runs_sql(rows: str, partition_keys: str) -> str:
    window_spec = f"(PARTITION BY {partition_keys}, microsecond(start_time) % 10000000 ORDER BY start_time)"
    return f"""(
    SELECT *, max(start_time) FILTER (is_first) OVER {window_spec} AS run
    FROM (SELECT *, lag(start_time) OVER {window_spec} IS DISTINCT FROM start_time - INTERVAL 10 SECOND
                    AS is_first
          FROM {rows}))"""


LEADERBOARD_STANDINGS_SQL = f"""
    WITH boards AS (
        SELECT *, date_trunc('month', start_time)::DATE AS month
        FROM {sql.select_top_three(sql.DISTINCT_CHANGES)}),
    stays AS (
        SELECT *, count(*) OVER (PARTITION BY month, nationality, run) AS stay
        FROM {_consecutive_runs_sql("boards", "month, nationality")})
    SELECT month, nationality, count(*) FILTER (rank = 1) AS firsts,
           count(*) FILTER (rank = 2) AS seconds, count(*) FILTER (rank = 3) AS thirds,
           max(stay) AS longest_stay, first(start_time ORDER BY stay DESC, start_time) AS stay_start
    FROM stays GROUP BY month, nationality"""


def latest_change_per_nationality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each nationality's latest stored average and change, with staleness in seconds."""
    return history.get_latest_changes(_changes(spark, sf_dir))


LATEST_CHANGE_PER_NATIONALITY_SQL = f"""
    SELECT nationality, start_time, end_time, avg_age, percentage_increase,
           (epoch_us(max(start_time) OVER ()) - epoch_us(start_time)) // 1000000 AS seconds_behind,
           count(*) OVER (PARTITION BY nationality) AS windows
    FROM {sql.DISTINCT_CHANGES}
    QUALIFY start_time = max(start_time) OVER (PARTITION BY nationality)"""


def rising_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find runs of consecutive windows in which a nationality's average age increased."""
    return history.find_rising_streaks(_changes(spark, sf_dir))


RISING_STREAKS_SQL = f"""
    WITH rises AS (
        SELECT * FROM {sql.DISTINCT_CHANGES}
        WHERE percentage_increase > 0 AND NOT isnan(percentage_increase))
    SELECT nationality, min(start_time) AS first_start, max(start_time) AS last_start,
           count(*) AS windows, first(prev_avg_age ORDER BY start_time) AS from_avg_age,
           last(avg_age ORDER BY start_time) AS to_avg_age,
           {sql.percent_change("to_avg_age", "from_avg_age")} AS total_increase
    FROM {_consecutive_runs_sql("rises", "nationality")} GROUP BY nationality, run HAVING count(*) >= 2"""


def change_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find outliers by z-score against each nationality's previous 100 stored changes."""
    return history.find_outliers(_changes(spark, sf_dir))


CHANGE_OUTLIERS_SQL = f"""
    SELECT nationality, start_time, percentage_increase, len(earlier)::INT AS history,
           (percentage_increase - list_avg(earlier)) / list_stddev_samp(earlier) AS z_score
    FROM (SELECT *, list(percentage_increase) OVER (PARTITION BY nationality ORDER BY start_time
                        ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS earlier
          FROM {sql.DISTINCT_CHANGES} WHERE isfinite(percentage_increase))
    WHERE history >= 20 AND list_min(earlier) < list_max(earlier) AND abs(z_score) > 3"""


def compact_change_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the change table, rewrite it partitioned by day, and return daily statistics."""
    changes_df = read_table(spark, sf_dir, "stored_changes")
    return maintenance.compact_changes(changes_df, new_scratch_path(spark, "compacted"))


COMPACT_CHANGE_TABLE_SQL = f"""
    SELECT start_time::DATE AS day, sum(copies)::BIGINT AS rows_in, count(*) AS rows_out,
           count(DISTINCT nationality) AS nationalities,
           count(*) - count(percentage_increase) AS null_changes,
           min(start_time) AS first_start, max(start_time) AS last_start
    FROM (SELECT *, count(*) AS copies FROM {sql.STORED_CHANGES} GROUP BY ALL) GROUP BY day"""


def audit_change_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count duplicates, invalid window bounds and inconsistent values in each day's changes."""
    return maintenance.audit_changes(read_table(spark, sf_dir, "stored_changes"))


def _differs_sql(actual: str, expected: str) -> str:
    return f"""{actual} IS DISTINCT FROM {expected}
        AND coalesce(abs({actual} - {expected}) > 1e-9 * (1 + abs({expected})), true)"""


AUDIT_CHANGE_TABLE_SQL = f"""
    WITH stored AS (
        SELECT *, {sql.percent_change("avg_age", "prev_avg_age")} AS increase, count(*) AS copies
        FROM {sql.STORED_CHANGES} GROUP BY ALL)
    SELECT c.start_time::DATE AS day, count(*) AS changes,
           sum(c.copies - 1)::BIGINT AS extra_copies,
           count(*) FILTER (epoch(c.start_time) % 10 <> 0
               OR c.end_time <> c.start_time + INTERVAL 60 SECOND
               OR c.prev_start_time <> c.start_time - INTERVAL 10 SECOND
               OR c.prev_end_time <> c.start_time + INTERVAL 50 SECOND) AS wrong_bounds,
           count(*) FILTER ({_differs_sql("c.percentage_increase", "c.increase")})
               AS wrong_percentage,
           count(p.copies) FILTER ({_differs_sql("c.prev_avg_age", "p.avg_age")}) AS broken_chain
    FROM stored c LEFT JOIN stored p
      ON c.nationality = p.nationality AND c.prev_start_time = p.start_time
    GROUP BY day"""


def merge_late_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the change table from on-time observations, then upsert corrections from late data."""
    observations_df = read_table(spark, sf_dir, "observations")
    table = maintenance.CorrectableChangeTable(
        spark, new_scratch_path(spark, "changes")
    )
    table.create(observations_df.filter(~is_late()))
    table.merge_late(observations_df.filter(is_late()), "stragglers")
    return table.read()


MERGE_LATE_CORRECTIONS_SQL = f"""
    WITH spread AS (
        SELECT *, received_at > event_time + INTERVAL 5 MINUTE AS late
        FROM {sql.explode_windows(sql.OBSERVATIONS)}),
    stored AS (
        SELECT nationality, start_time, true AS was_stored
        FROM {sql.changes("(SELECT * FROM spread WHERE NOT late)")}),
    touched AS (
        SELECT DISTINCT nationality, {sql.epoch_to_timestamp("s + unnest([0, 10])")} AS start_time, true AS has_late
        FROM spread WHERE late)
    SELECT complete.*, CASE WHEN was_stored IS NULL THEN 'inserted'
                            WHEN has_late THEN 'updated' ELSE 'unchanged' END AS action
    FROM {sql.changes("spread")} complete
    LEFT JOIN stored USING (nationality, start_time)
    LEFT JOIN touched USING (nationality, start_time)"""
