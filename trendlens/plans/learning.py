"""Jobs that train models on the source tables and generate predictions."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from trendlens.models.forecast import forecast_ages
from trendlens.models.group_types import cluster_groups, build_group_profiles
from trendlens.models.member_ages import estimate_ages
from trendlens.sources.tables import read_table

TRAIN_BEFORE = datetime(2024, 3, 11, tzinfo=timezone.utc)


def forecast_hourly_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each nationality's hourly average age as a baseline for the observed value."""
    return forecast_ages(read_table(spark, sf_dir, "observations"), TRAIN_BEFORE)


def estimate_member_ages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each member's age from the rest of the group, for imputing missing ages."""
    return estimate_ages(read_table(spark, sf_dir, "messages"), TRAIN_BEFORE)


def cluster_group_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the observed groups into five types by size and member ages."""
    return cluster_groups(build_group_profiles(read_table(spark, sf_dir, "messages")))
