"""Ratio expressions that return null instead of raising when undefined."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide


def percentage_change(current: Column, previous: Column) -> Column:
    """Return the signed percentage change; null if either input is null or ``previous`` is zero."""
    return try_divide(current - previous, previous) * 100


def is_finite(value: Column) -> Column:
    """Check whether a double is neither NaN nor infinite."""
    return F.abs(value) < float("inf")
