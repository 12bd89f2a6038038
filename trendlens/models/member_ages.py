"""Estimate a member's age from the other members of the group."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    get,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from trendlens.functions.members import clamp_age, is_plausible_age, plausible_ages
from trendlens.functions.times import parse_time, utc_hour_of_day
from trendlens.models.additive import (
    AdditiveModel,
    compute_baseline_age,
    weighted_median,
)
from trendlens.sources.scratch import materialize

_FEATURES = ("peer_age", "peer_band", "company", "alone", "hour_of_day", "origin")
_FACTORS = (["alone", "hour_of_day"], ["company", "peer_band"], ["alone", "origin"])
_SHRINKAGE = 20

# Groups with at least this many companions are similar enough to share a factor level.
_COMPANION_COUNT_CAP = 5


def estimate_ages(messages: DataFrame, train_before: datetime) -> DataFrame:
    """Train on messages received before ``train_before`` and estimate member ages in the rest.

    The baseline is the median age of the member's companions, or the overall median if there are
    none. It is then adjusted for hour of day, the number and age of companions, and nationality.
    Neither the member's own age nor any device ID is used as a feature.
    """
    is_training = col("received_at") < lit(train_before)
    weight = col("members")
    train_df = materialize(
        _build_member_features(messages.filter(is_training))
        .filter(is_plausible_age(col("age")))
        .groupBy(*_FEATURES, "age")
        .agg(count("*").alias("members"))
    )
    overall_median = compute_baseline_age(train_df, weighted_median(col("age"), weight))
    model = AdditiveModel(coalesce("peer_age", overall_median))
    for factor in _FACTORS:
        model = model.fit_factor(
            train_df, factor, "age", weighted_median, weight, _SHRINKAGE
        )
    return model.predict(
        _build_member_features(messages.filter(~is_training)), "estimate"
    ).select(
        "message_id",
        "position",
        "age",
        clamp_age(col("estimate")).alias("estimated_age"),
    )


def _build_member_features(messages: DataFrame) -> DataFrame:
    """Build member features. ``peer_age`` is the upper median of the other members' known ages.

    Removing one age from a sorted list shifts its median by at most one position. Each member
    therefore needs only the middle ages, so the cost per member is independent of group size.
    """
    ages, known_count = col("ages"), col("known")
    mid_index = floor((size(ages) - 1) / 2).cast("int")
    event_time = coalesce(parse_time(col("time_text")), "received_at")
    groups = messages.withColumn("ages", sort_array(plausible_ages())).select(
        "message_id",
        "participants",
        utc_hour_of_day(event_time).alias("hour_of_day"),
        size(ages).alias("known"),
        get(ages, floor(size(ages) / 2).cast("int")).alias("median"),
        get(ages, mid_index).alias("lower"),
        get(ages, mid_index + 1).alias("upper"),
    )
    age = col("member.age")
    is_known = coalesce(is_plausible_age(age), lit(False))
    peer_age = (
        when(~is_known, col("median"))
        .when(age > col("lower"), col("lower"))
        .otherwise(col("upper"))
    )
    return (
        groups.select("*", posexplode("participants").alias("position", "member"))
        .filter(col("member").isNotNull())
        .select(
            "message_id",
            "position",
            age,
            "hour_of_day",
            peer_age.alias("peer_age"),
            coalesce(floor(peer_age / 5), lit(-1)).alias("peer_band"),
            least(known_count - is_known.cast("int"), lit(_COMPANION_COUNT_CAP)).alias(
                "company"
            ),
            peer_age.isNull().alias("alone"),
            coalesce("member.nationality", lit("")).alias("origin"),
        )
    )
