"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder named in ``spark.checkpoint.dir``.

    Where it is unset, a local session gets a temporary folder. A cluster must name one, because
    its executors share no temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="trendlens-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/trendlens/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a Parquet table in the shared folder and read it back.

    This truncates the lineage and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_partitions(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` in the shared folder so that its partitioning and row order are stable."""
    context = df.sparkSession.sparkContext
    folder = get_shared_folder(df.sparkSession)
    if urlparse(folder).path not in (context.getCheckpointDir() or ""):
        context.setCheckpointDir(folder)
    return df.checkpoint()
