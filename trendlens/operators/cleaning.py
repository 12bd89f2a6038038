"""Filter, normalize and deduplicate rows before analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import btrim, col, lit, upper

from trendlens.functions.members import is_plausible_age


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with any null in ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    for column in columns:
        df = df.filter(col(column).isNotNull())
    return df


def clean_observations(observations: DataFrame) -> DataFrame:
    """Trim and uppercase nationalities, drop placeholder ages and deduplicate observations."""
    nationality = upper(btrim("nationality", lit(" \t\r\n")))
    return (
        drop_null_rows(observations, "event_time")
        .filter(is_plausible_age(col("age")))
        .select("event_time", "device_id", nationality.alias("nationality"), "age")
        .filter(col("nationality") != "")
        .distinct()
    )


def deduplicate_changes(changes: DataFrame, key: str = "nationality") -> DataFrame:
    """Drop duplicate rows left in a change table by retried writes."""
    return changes.dropDuplicates([key, "start_time"])
