"""Interval merging for the half-open ranges found in each document."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    arrays_zip,
    col,
    collect_list,
    lit,
    sort_array,
    when,
)


def merge_spans(
    ranges: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge overlapping ``start``/``end`` ranges into a sorted ``spans`` array per key.

    Adjacent ranges are merged too. ``extra_aggs`` are additional aggregates over each key's rows.
    """
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_span_start = col("reached").isNull() | (col("start") > col("reached"))
    starts = sort_array(collect_list(when(is_span_start, col("start"))))
    prev_ends = sort_array(collect_list(when(is_span_start, col("reached"))))
    ends = array_append(prev_ends, F.max("end"))
    spans = (
        arrays_zip(starts, ends).cast("array<struct<start:int,end:int>>").alias("spans")
    )
    return (
        ranges.withColumn("reached", prev_max_end)
        .groupBy(*keys)
        .agg(spans, *extra_aggs)
    )


def total_length(spans: Column) -> Column:
    """Sum the lengths of disjoint spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
