"""State partition tuning based on batch size, which Spark does not do automatically."""

from __future__ import annotations

import math
from dataclasses import replace

from trendlens.streaming.sinks import PARTITIONS, StreamJob

# Target input size per partition: a few hundred thousand rows of compressed columnar data or text.
COLUMNAR_BYTES = 8 * 2**20
TEXT_BYTES = 64 * 2**20

_UNLOAD_STATE = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}


def tune_for_backlog(
    job: StreamJob, size: int, file_format: str = "parquet"
) -> StreamJob:
    """Tune a job for a single batch of ``size`` bytes, adding partitions to bound task size.

    A higher session partition count takes precedence, as does the count in an existing checkpoint.
    If the tasks outnumber the cores, each unloads its state store on commit to free memory.
    """
    required_partitions = _estimate_partition_count(size, file_format)
    if required_partitions > job.spark.sparkContext.defaultParallelism:
        job = replace(job, options={**_UNLOAD_STATE, **job.options})
    return _with_partitions(job, max(required_partitions, job.partitions()))


def tune_for_deliveries(
    job: StreamJob, size: int, file_format: str = "parquet"
) -> StreamJob:
    """Tune a job for many batches of up to ``size`` bytes each.

    Every batch commits one file per state partition, regardless of row count. The partition count
    is therefore based on the batch size or the available cores rather than the full table size.
    """
    parallelism = min(job.partitions(), job.spark.sparkContext.defaultParallelism)
    return _with_partitions(
        job, max(_estimate_partition_count(size, file_format), parallelism)
    )


def _estimate_partition_count(size: int, file_format: str) -> int:
    return math.ceil(
        size / (COLUMNAR_BYTES if file_format in ("parquet", "orc") else TEXT_BYTES)
    )


def _with_partitions(job: StreamJob, count: int) -> StreamJob:
    return replace(job, overrides={**job.overrides, PARTITIONS: str(count)})
