"""Helpers for applying Python functions to Arrow batches in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from trendlens.llm.corpus import unique_column_name

Item = TypeVar("Item")

# Intermediate arrays are many times larger than the input text; this size keeps them in CPU cache.
SLICE_BYTES = 256 * 1024
_ROW_OVERHEAD = 64

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``BATCH_BYTES``, unless the session already configures a limit.

    A task holds several off-heap copies of a batch, in the JVM and in the Python worker. With
    Spark's default size, these total hundreds of megabytes for long texts. Rows are never split.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def text_bytes(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Batch consecutive items, yielding each batch once its total size reaches ``target_size``."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += size_fn(item)
        if total_size >= target_size:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def slice_by_size(
    values: pa.Array, target_size: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split a binary or list array into slices of about ``target_size`` bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    offset = 0
    for sizes in batch_by_size(
        length_fn(values).to_pylist(), lambda size: size + _ROW_OVERHEAD, target_size
    ):
        yield values.slice(offset, len(sizes))
        offset += len(sizes)


def add_columns(
    df: DataFrame,
    input_col: Column,
    output_ddl: str,
    compute_fn: Callable[[pa.Array], Sequence],
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``output_ddl`` using an Arrow UDF, replacing any with the same names.

    ``compute_fn`` takes a slice of the non-null ``input_col`` values and returns one sequence per
    output column. Only ``input_col`` is sent from the JVM to Python.
    """
    limit_arrow_batches(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slice_by_size(batch, slice_size):
                results = zip(compute_fn(batch_slice), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for filters on its result.
    compute_udf = arrow_udf(process_batches, schema).asNondeterministic()
    result_col = unique_column_name(df, "result")
    output_cols = {name: col(result_col)[name] for name in schema.names}
    return (
        df.withColumn(result_col, compute_udf(input_col))
        .withColumns(output_cols)
        .drop(result_col)
    )
