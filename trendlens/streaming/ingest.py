"""Streaming ingestion of request bodies into the landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators.payloads import (
    count_hourly_intake,
    land_payloads,
    filter_rejected,
    validate_payloads,
)
from trendlens.sources.tables import append_once, read_committed
from trendlens.streaming.sinks import StreamJob, to_foreach_batch

_INTAKE_SCHEMA = "hour_start timestamp, received bigint, landed bigint, rejected bigint"


def land_stream(
    payloads: DataFrame, input_dir: str, log_dir: str, checkpoint: str
) -> StreamJob:
    """Write each valid request body to ``input_dir`` exactly once.

    Rejected payloads go to ``rejected`` and hourly totals to ``counts``, both under ``log_dir``.
    """

    def write_batch(batch: DataFrame, label: str) -> None:
        batch.persist()
        try:
            land_payloads(batch, input_dir, label)
            append_once(filter_rejected(batch), f"{log_dir}/rejected", label)
            append_once(count_hourly_intake(batch), f"{log_dir}/counts", label)
        finally:
            batch.unpersist()

    return to_foreach_batch(validate_payloads(payloads), write_batch, checkpoint)


def read_intake(spark: SparkSession, log_dir: str) -> DataFrame:
    """Sum the counts logged by :func:`land_stream` for each UTC hour of arrival."""
    totals = (F.sum(name).alias(name) for name in ("received", "landed", "rejected"))
    return (
        read_committed(spark, f"{log_dir}/counts", _INTAKE_SCHEMA)
        .groupBy("hour_start")
        .agg(*totals)
    )
