"""Forecast each nationality's mean age one hour ahead."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, timestamp_seconds

from trendlens.functions.durations import HOUR, WEEK
from trendlens.functions.members import clamp_age, is_plausible_age
from trendlens.functions.times import utc_hour_of_day
from trendlens.models.additive import AdditiveModel, compute_baseline_age, weighted_mean
from trendlens.operators.cleaning import drop_null_rows
from trendlens.operators.ordered import with_bounded_window_columns
from trendlens.operators.totals import mean, aggregate_measure_by_pane
from trendlens.sources.scratch import materialize

_FACTORS = (["hour_of_day"], ["nationality"], ["last_hour_decade"])
_SHRINKAGE = 10


def forecast_ages(observations: DataFrame, train_before: datetime) -> DataFrame:
    """Train on the hours before ``train_before`` and forecast every remaining non-empty hour.

    A forecast sums the effects of hour of day, nationality, and that nationality's mean age in
    the previous hour. No data from the forecast hour or later is used.
    """
    features = materialize(_build_hourly_features(observations))
    is_training = col("hour_start") < lit(train_before)
    train_df = features.filter(is_training)
    model = AdditiveModel(
        compute_baseline_age(train_df, weighted_mean(col("avg_age"), lit(1)))
    )
    for factor in _FACTORS:
        model = model.fit_factor(
            train_df, factor, "avg_age", weighted_mean, lit(1), _SHRINKAGE
        )
    return model.predict(features.filter(~is_training), "forecast").select(
        "nationality",
        "hour_start",
        "avg_age",
        clamp_age(col("forecast")).alias("forecast_age"),
    )


def _build_hourly_features(observations: DataFrame) -> DataFrame:
    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        prev_age = F.max("avg_age").over(window.rangeBetween(-HOUR, -HOUR))
        return {"last_hour_decade": coalesce(floor(prev_age / 10), lit(-1))}

    valid_df = drop_null_rows(observations, "nationality").filter(
        is_plausible_age(col("age"))
    )
    hourly_ages = aggregate_measure_by_pane(valid_df, HOUR).select(
        "nationality", "pane", mean().alias("avg_age")
    )
    return (
        with_bounded_window_columns(
            hourly_ages, build_lag_features, ["nationality"], "pane", -HOUR, WEEK
        )
        .withColumn("hour_start", timestamp_seconds("pane"))
        .withColumn("hour_of_day", utc_hour_of_day("hour_start"))
    )
