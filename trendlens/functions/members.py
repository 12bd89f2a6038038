"""Column expressions over a message's ``participants`` array."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    greatest,
    least,
    lit,
)

MIN_AGE = 0
MAX_AGE = 120


def is_plausible_age(age: Column) -> Column:
    """Check whether an age is in range, rejecting sentinel values such as -1, 255 and 999."""
    return age.between(MIN_AGE, MAX_AGE)


def clamp_age(estimate: Column) -> Column:
    """Clamp an estimate to the plausible age range."""
    return least(greatest(estimate, lit(MIN_AGE)), lit(MAX_AGE))


def member_values(field: str) -> Column:
    """Return the non-null values of a participant field; empty if ``participants`` is null."""
    return coalesce(array_compact(col("participants")[field]), array())


def plausible_ages() -> Column:
    """Return the participant ages that are in the plausible range."""
    return F.filter(member_values("age"), is_plausible_age)


def list_size(values: Column) -> Column:
    """Return the size of an array, or zero if it is null."""
    return coalesce(array_size(values), lit(0))


def list_sum(values: Column) -> Column:
    """Sum an array of non-null integers as a ``bigint``."""
    return aggregate(values, lit(0).cast("bigint"), lambda acc, value: acc + value)
