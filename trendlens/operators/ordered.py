"""Order-dependent calculations that avoid processing a whole series in a single task.

Each series is split into chunks, and window functions run within each chunk. Values that depend
on other chunks come from an aggregate with one row per chunk, or from a few boundary rows
replicated from the adjacent chunk. Keys must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    unix_micros,
    when,
)

from trendlens.functions.durations import DAY, Duration
from trendlens.functions.times import bucket_seconds, floor_to

_CHUNK_COLUMN = "_chunk"
_CARRY_COLUMN = "_carry"
_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


def with_preceding_max(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    time_col: str,
    chunk_size: Duration,
) -> DataFrame:
    """Add the maximum ``value`` over each key's preceding rows. Timestamps must be unique per key."""
    chunk_window = (
        Window.partitionBy(*keys, _CHUNK_COLUMN)
        .orderBy(time_col)
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    return (
        _with_carry(df, keys, bucket_seconds(time_col, chunk_size), F.max, value)
        .withColumn(
            output_col, greatest(_CARRY_COLUMN, F.max(value).over(chunk_window))
        )
        .drop(_CHUNK_COLUMN, _CARRY_COLUMN)
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    time_col: str,
    chunk_size: Duration = DAY,
) -> DataFrame:
    """Add a 1-based row number per key, ordered by time. Timestamps must be unique per key."""
    chunk_window = Window.partitionBy(*keys, _CHUNK_COLUMN).orderBy(time_col)
    return (
        _with_carry(df, keys, bucket_seconds(time_col, chunk_size), F.sum, lit(1))
        .withColumn(
            output_col,
            coalesce(_CARRY_COLUMN, lit(0)) + row_number().over(chunk_window),
        )
        .drop(_CHUNK_COLUMN, _CARRY_COLUMN)
    )


def aggregate_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    step_seconds: int,
    *agg_exprs: Column,
) -> DataFrame:
    """Aggregate each key's maximal runs of rows exactly ``step_seconds`` apart (gaps and islands).

    Timestamps must be unique per key. Rows with different offsets modulo the step form separate runs.
    """
    time_micros = unix_micros(time_col)
    step_micros = step_seconds * 1_000_000
    phased_df = df.withColumn("_phase", pmod(time_micros, lit(step_micros)))
    numbered_df = with_row_number(phased_df, "_number", [*keys, "_phase"], time_col)
    run_id = time_micros - col("_number") * step_micros
    return numbered_df.groupBy(*keys, run_id.alias("_run")).agg(*agg_exprs).drop("_run")


def with_bounded_window_columns(
    df: DataFrame,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    keys: Sequence[str],
    order_col: str,
    max_offset: int,
    chunk_size: int,
) -> DataFrame:
    """Add window columns that look at most ``max_offset`` ahead, or behind if it is negative.

    Rows are chunked by the integer ``order_col``. Those within ``max_offset`` of an adjacent chunk
    are replicated to it, so the result matches a single window over the whole key. This function
    allows null keys.
    """
    if abs(max_offset) > chunk_size:
        raise ValueError("A chunk must be at least as long as the reach")
    source_chunk = floor_to(col(order_col), chunk_size)
    overlap_chunk = floor_to(col(order_col) - max_offset, chunk_size)
    chunks = when(source_chunk == overlap_chunk, array(source_chunk)).otherwise(
        array(source_chunk, overlap_chunk)
    )
    return (
        df.withColumn(_CHUNK_COLUMN, explode(chunks))
        .withColumns(
            build_columns(Window.partitionBy(*keys, _CHUNK_COLUMN).orderBy(order_col))
        )
        .filter(col(_CHUNK_COLUMN) == source_chunk)
        .drop(_CHUNK_COLUMN)
    )


def with_global_row_number(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based global row number without reshuffling. Input must be sorted and checkpointed."""
    indexed_df = sorted_df.withColumns(
        {_CHUNK_COLUMN: spark_partition_id(), "_id": monotonically_increasing_id()}
    )
    cumulative_count = F.sum("_rows").over(Window.orderBy(_CHUNK_COLUMN))
    offsets_df = (
        indexed_df.groupBy(_CHUNK_COLUMN)
        .agg(count("*").alias("_rows"), F.max("_id").alias("_last_id"))
        .select(
            _CHUNK_COLUMN, (cumulative_count - col("_last_id")).alias(_CARRY_COLUMN)
        )
    )
    # Safe to broadcast: there is one offset row per partition, regardless of table size.
    return indexed_df.join(broadcast(offsets_df), _CHUNK_COLUMN).select(
        (col("_id") + col(_CARRY_COLUMN)).alias(output_col), *sorted_df.columns
    )


def _with_carry(
    df: DataFrame,
    keys: Sequence[str],
    chunk_id: Column,
    agg_func: Callable[[Column], Column],
    value: Column,
) -> DataFrame:
    """Add each row's chunk ID and the aggregate of ``value`` over its key's preceding chunks.

    Every row has a match in the join. A left join is used so that the optimizer does not add a
    null filter to one branch, which would prevent the two branches from sharing a scan.
    """
    chunked_df = df.withColumn(_CHUNK_COLUMN, chunk_id)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(_CHUNK_COLUMN)
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    carry_df = (
        chunked_df.groupBy(*keys, _CHUNK_COLUMN)
        .agg(agg_func(value).alias(_CARRY_COLUMN))
        .withColumn(_CARRY_COLUMN, agg_func(col(_CARRY_COLUMN)).over(preceding_window))
    )
    return chunked_df.join(carry_df, [*keys, _CHUNK_COLUMN], "left")
