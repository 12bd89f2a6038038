"""Read Parquet tables with explicit schemas, in batch or as streams, and append to them."""

from __future__ import annotations

import re
import uuid
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import StructType

from trendlens.functions.times import utc_date
from trendlens.sources import folders, schemas

Schema = StructType | str

DAY_COLUMN = "day"

# Spark's default 128 MiB Parquet split can leave one task with over ten million observations to
# sort or aggregate.
STREAM_SPLIT_BYTES = 8 * 2**20

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_TIMESTAMP_RESOLUTION = timedelta(microseconds=1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream whose first micro-batch includes all existing files."""
    path = f"{data_dir}/{name}.parquet"
    if folders.is_file(spark, path):
        # The file stream source accepts a folder or a glob, but not a plain file path.
        path = f"{data_dir}/{{{name}}}.parquet"
    return stream_files(spark, path, schemas.TABLE_SCHEMAS[name])


def stream_files(
    spark: SparkSession,
    path: str,
    schema: Schema,
    file_format: str = "parquet",
    **options,
) -> DataFrame:
    """Stream files in splits of at most ``STREAM_SPLIT_BYTES``, regardless of batch size.

    Each micro-batch reads the split size from the session that created the source. The source is
    therefore created in a separate session and exposed through a global temp view, leaving the
    configuration of ``spark`` unchanged.
    """
    source_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - source_session.conf.getAll.items():
        source_session.conf.set(key, value)
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    split_bytes = java_utils.byteStringAsBytes(
        source_session.conf.get(_MAX_PARTITION_BYTES_KEY)
    )
    source_session.conf.set(
        _MAX_PARTITION_BYTES_KEY, min(split_bytes, STREAM_SPLIT_BYTES)
    )

    view = f"stream_{uuid.uuid4().hex}"
    source_session.readStream.load(
        path, file_format, schema, **options
    ).createGlobalTempView(view)
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def create_empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(
        *(lit(None).cast(f.dataType).alias(f.name) for f in fields)
    )


def read_committed(
    spark: SparkSession, path: str, schema: Schema = schemas.CHANGES_SCHEMA
) -> DataFrame:
    """Read the data committed to ``path``, or return an empty DataFrame if there is none yet.

    In a stream's output folder, files from failed or incomplete batches are excluded.
    """
    empty_df = create_empty_table(spark, schema)
    if not folders.exists(spark, path):
        return empty_df
    return spark.read.schema(empty_df.schema).parquet(path).select(*empty_df.columns)


def with_day(changes: DataFrame) -> DataFrame:
    """Add the change table's partition column: the UTC date of ``start_time``."""
    return changes.withColumn(DAY_COLUMN, utc_date("start_time"))


def filter_by_period(
    changes: DataFrame, since: datetime | None, until: datetime | None
) -> DataFrame:
    """Filter to changes with ``since <= start_time < until``.

    Each bound must be either ``None`` (unbounded) or a timezone-aware datetime.
    """
    if any(bound is not None and bound.tzinfo is None for bound in (since, until)):
        raise ValueError("The bounds of a period need a time zone")
    if since is not None:
        changes = changes.filter(col("start_time") >= since)
    return changes if until is None else changes.filter(col("start_time") < until)


def read_period(
    spark: SparkSession,
    path: str,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Read a time range from a change table partitioned by day, using partition pruning."""
    changes = read_committed(
        spark, path, f"{schemas.CHANGES_SCHEMA}, {DAY_COLUMN} date"
    )
    day = col(DAY_COLUMN)
    if since is not None:
        changes = changes.filter(day.isNull() | (day >= utc_date(lit(since))))
    if until is not None:
        changes = changes.filter(
            day.isNull() | (day <= utc_date(lit(until - _TIMESTAMP_RESOLUTION)))
        )
    return filter_by_period(changes, since, until).drop(DAY_COLUMN)


def read_file_tree(
    spark: SparkSession, path: str, schema: Schema = schemas.CHANGES_SCHEMA
) -> DataFrame:
    """Recursively read every ``*.parquet`` file under ``path``, regardless of its writer."""
    if not folders.exists(spark, path):
        return create_empty_table(spark, schema)
    if folders.exists(spark, f"{path}/_spark_metadata"):
        # A glob makes Spark list the folder instead of using the file sink's metadata log.
        path = f"{path}/{{[^_.]*,_spark_metadata}}"
    reader = spark.read.schema(schema).options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    return reader.parquet(path)


def file_position_hash() -> Column:
    """Hash a row's source file path and row index. The result is stable across task retries."""
    return xxhash64("_metadata.file_path", "_metadata.row_index")


def write_partitioned(
    df: DataFrame, path: str, column: str, mode: str = "error"
) -> None:
    """Write Parquet partitioned by ``column``, rebalancing to avoid small files and task skew."""
    df.hint("rebalance", column).write.mode(mode).partitionBy(column).parquet(path)


def append_once(
    df: DataFrame, path: str, label: str, file_format: str = "parquet"
) -> None:
    """Idempotently append ``df`` as ``batch=<label>``, skipping existing or empty batches."""
    if not re.fullmatch(r"[\w.-]+", label, re.ASCII):
        raise ValueError(
            f"A label takes letters, digits, '.', '_' and '-', unlike {label!r}"
        )
    spark, name = df.sparkSession, f"batch={label}"
    if folders.exists(spark, f"{path}/{name}"):
        # A replayed micro-batch must still be computed, or the stream's state would not be saved.
        df.write.format("noop").mode("append").save()
        return
    with folders.publishing(spark, path, name) as staging_path:
        df.write.format(file_format).save(staging_path)
        if (
            spark.read.format(file_format)
            .schema(df.schema)
            .load(staging_path)
            .isEmpty()
        ):
            raise folders.EmptyDraftError
