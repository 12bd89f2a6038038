"""Change table maintenance: late-data corrections, compaction and consistency checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    first,
    least,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    when,
)

from trendlens.functions.ratios import percentage_change
from trendlens.functions.times import floor_to, shift_time, time_bucket, utc_date
from trendlens.functions.windows import MINUTE_WINDOWS, Windows
from trendlens.operators.averages import to_change_table
from trendlens.operators.cleaning import deduplicate_changes, drop_null_rows
from trendlens.operators.totals import (
    AGE,
    aggregate_measure_by_pane,
    compute_paired_totals,
)
from trendlens.sources import schemas
from trendlens.sources.scratch import materialize
from trendlens.sources.tables import read_committed, write_partitioned
from trendlens.sources.versioned import VersionedTable

_ROW_KEY = ["nationality", "start_time"]
_PANES_SCHEMA = "nationality string, pane bigint, rows bigint, count bigint, sum bigint, batch string"
_INITIAL_BATCH_LABEL = "initial"

# Tolerance for comparing doubles, scaled by their magnitude.
_TOLERANCE = 1e-9


class CorrectableChangeTable:
    """A change table, partitioned by day, that supports incremental corrections for late data.

    The underlying pane totals are also partitioned by day, so a correction reads only the affected
    partitions and never rescans earlier observations. The ``action`` column records whether late
    data ``inserted`` or ``updated`` a row, or left it ``unchanged``.
    """

    def __init__(
        self, spark: SparkSession, path: str, windows: Windows = MINUTE_WINDOWS
    ) -> None:
        self.spark = spark
        self.windows = windows
        self.panes = VersionedTable(
            spark, f"{path}/panes", _PANES_SCHEMA, _epoch_to_utc_date(col("pane"))
        )
        self.table = VersionedTable(
            spark,
            f"{path}/changes",
            f"{schemas.CHANGES_SCHEMA}, action string",
            utc_date("start_time"),
        )

    def read(self) -> DataFrame:
        """Return the stored rows."""
        return self.table.read()

    def create(self, observations: DataFrame) -> None:
        """Run the initial load from ``observations``. Safe to retry after a crash."""
        self.panes.replace(self._panes(observations, _INITIAL_BATCH_LABEL))
        self.table.replace(
            self._changes(self._pairs(self.panes.read()), lit("unchanged"))
        )

    def merge_late(self, late_observations: DataFrame, batch_id: str) -> None:
        """Upsert the changes affected by a batch of ``late_observations``.

        ``batch_id`` identifies the batch. The merge is idempotent, so it can be retried after a crash.
        """
        batch_label = f"late-{batch_id}"
        new_panes = materialize(self._panes(late_observations, batch_label))
        is_new = col("batch") == batch_label
        self.panes.upsert(
            new_panes,
            lambda stored, updates: stored.filter(~is_new).unionByName(updates),
            batch_label,
        )

        # Panes that feed the same change row as a new pane are in its time bucket or an adjacent one.
        span_seconds = self.windows.length + self.windows.slide
        bucket = floor_to(col("pane"), span_seconds)
        candidate_bucket = explode(
            array(bucket - span_seconds, bucket, bucket + span_seconds)
        )
        affected_buckets = new_panes.select(
            "nationality", candidate_bucket.alias("stretch")
        ).distinct()
        date_range = sequence(
            _epoch_to_utc_date(col("pane") - span_seconds),
            _epoch_to_utc_date(col("pane") + span_seconds),
        )
        affected_days = explode(date_range.cast("array<string>"))
        candidate_panes = (
            self.panes.read(
                day for (day,) in new_panes.select(affected_days).distinct().collect()
            )
            .withColumn("stretch", bucket)
            .join(affected_buckets, ["nationality", "stretch"], "left_semi")
            .drop("stretch")
            .withColumn("new", is_new.cast("int"))
            .withColumn("initial", (col("batch") == _INITIAL_BATCH_LABEL).cast("int"))
        )
        affected_pairs = self._pairs(candidate_panes).filter(
            col("new") + col("prev_new") > 0
        )
        in_initial_load = least("initial", "prev_initial") > 0
        corrections = self._changes(
            affected_pairs, when(in_initial_load, "updated").otherwise("inserted")
        )
        self.table.upsert(corrections, _upsert_rows, batch_label)

    def _panes(self, observations: DataFrame, batch_label: str) -> DataFrame:
        panes = aggregate_measure_by_pane(
            drop_null_rows(observations, "nationality"), self.windows.pane
        )
        return panes.withColumn("batch", lit(batch_label))

    def _pairs(self, panes: DataFrame) -> DataFrame:
        return compute_paired_totals(
            panes.drop("batch"), self.windows, ["nationality"], self.windows.slide
        )

    def _changes(self, paired_totals: DataFrame, action: Column) -> DataFrame:
        return to_change_table(
            paired_totals, self.windows, AGE, self.windows.slide, action.alias("action")
        )


def _epoch_to_utc_date(epoch_seconds: Column) -> Column:
    return utc_date(timestamp_seconds(epoch_seconds))


def _upsert_rows(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    return stored.join(corrections, _ROW_KEY, "left_anti").unionByName(corrections)


def compact_changes(changes: DataFrame, path: str) -> DataFrame:
    """Deduplicate a change table and write it to a new ``path``, partitioned by UTC day.

    Returns a daily summary that reconciles the source with the output read back from ``path``.
    """
    changes_with_day = changes.withColumn("day", utc_date("start_time"))
    write_partitioned(deduplicate_changes(changes_with_day), path, "day")
    output_summary = (
        read_committed(changes.sparkSession, path, changes_with_day.schema)
        .groupBy("day")
        .agg(
            count("*").alias("rows_out"),
            count_distinct("nationality").alias("nationalities"),
            count_if(col("percentage_increase").isNull()).alias("null_changes"),
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
        )
    )
    return (
        changes_with_day.groupBy("day")
        .agg(count("*").alias("rows_in"))
        .join(output_summary, "day", "left")
    )


def audit_changes(changes: DataFrame, windows: Windows = MINUTE_WINDOWS) -> DataFrame:
    """Count the consistency violations in a stored change table for each UTC day.

    ``extra_copies`` counts duplicates from retried writes, ``wrong_bounds`` rows written with other
    window settings, and ``wrong_percentage`` percentages that do not match the row's averages.
    ``broken_chain`` counts rows whose previous average differs from the one stored a slide earlier,
    as happens when a stream loses its state.
    """
    start = col("start_time")
    prev_start = shift_time(start, -windows.slide)
    has_valid_bounds = (
        (start == time_bucket(start, windows.slide))
        & (col("end_time") == shift_time(start, windows.length))
        & (col("prev_start_time") == prev_start)
        & (col("prev_end_time") == shift_time(prev_start, windows.length))
    )
    value_columns = [name for name in changes.columns if name not in _ROW_KEY]
    deduplicated_changes = changes.groupBy(*_ROW_KEY).agg(
        count("*").alias("copies"), *(first(name).alias(name) for name in value_columns)
    )
    prev_averages = deduplicated_changes.select(
        "nationality",
        start.alias("prev_start_time"),
        struct("avg_age").alias("earlier"),
    )
    expected_increase = percentage_change(col("avg_age"), col("prev_avg_age"))
    has_valid_prev_avg = col("earlier").isNull() | _is_close(
        col("prev_avg_age"), col("earlier.avg_age")
    )
    return (
        deduplicated_changes.join(
            prev_averages, ["nationality", "prev_start_time"], "left"
        )
        .groupBy(utc_date(start).alias("day"))
        .agg(
            count("*").alias("changes"),
            F.sum(col("copies") - 1).alias("extra_copies"),
            count_if(~has_valid_bounds).alias("wrong_bounds"),
            count_if(~_is_close(col("percentage_increase"), expected_increase)).alias(
                "wrong_percentage"
            ),
            count_if(~has_valid_prev_avg).alias("broken_chain"),
        )
    )


def _is_close(actual: Column, expected: Column) -> Column:
    within_tolerance = F.abs(actual - expected) <= _TOLERANCE * (1 + F.abs(expected))
    return actual.eqNullSafe(expected) | coalesce(within_tolerance, lit(False))
