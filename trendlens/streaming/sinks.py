"""Streaming sinks. Each sink is checkpointed and resumes without duplicating rows."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trendlens.functions.durations import Duration, interval_text
from trendlens.sources import folders
from trendlens.sources.scratch import is_local
from trendlens.sources.tables import DAY_COLUMN, with_day
from trendlens.streaming.console import print_rows
from trendlens.streaming.progress import observe_output_count

PARTITIONS = "spark.sql.shuffle.partitions"

# Unlike Spark's default encoding, this one lets readers skip Parquet row groups by timestamp.
_COMPACT_TIMES = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Store state in RocksDB instead of on the heap, for streams whose state grows with their input.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On local or mounted filesystems, the default manager spawns several processes per rename.
_PLAIN_RENAMES = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

# A query copies the session config at startup, so queries must start one at a time.
_STARTING = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A restartable streaming job with its sink and checkpoint.

    ``options`` and ``overrides`` are session settings scoped to this job. User settings take
    precedence over ``options``, and ``overrides`` take precedence over both.
    """

    spark: SparkSession
    writer: DataStreamWriter
    checkpoint: str
    options: Mapping[str, str] = field(default_factory=dict)
    overrides: Mapping[str, str] = field(default_factory=dict)

    def start(self, every: Duration = 0) -> StreamingQuery:
        """Run in the background until stopped, using ``every`` as the trigger interval."""
        return self._launch(processingTime=interval_text(every))

    def catch_up(self) -> StreamingQuery:
        """Process all available input, then stop. Open windows remain in the checkpoint."""
        query = self._launch(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return query

    def partitions(self) -> int:
        """Return the number of state partitions that a new checkpoint would use."""
        conf = self.spark.conf
        with _STARTING:
            default = self._defaults().get(PARTITIONS, conf.get(PARTITIONS))
            return int(self.overrides.get(PARTITIONS, conf.get(PARTITIONS, default)))

    def _launch(self, **trigger) -> StreamingQuery:
        writer = self.writer.option("checkpointLocation", self.checkpoint)
        with _STARTING, _temporary_session_options(
            self.spark, self._defaults(), self.overrides
        ):
            return writer.trigger(**trigger).start()

    def _defaults(self) -> dict[str, str]:
        return {**_COMPACT_TIMES, **self._local_options(), **self.options}

    def _local_options(self) -> dict[str, str]:
        """Return settings that reduce per-batch overhead on mounted filesystems or in local mode."""
        if not folders.is_on_local_disk(self.spark, self.checkpoint):
            return {}
        if not is_local(self.spark):
            return _PLAIN_RENAMES
        # State partitions default to 200 and are never coalesced.
        return {
            **_PLAIN_RENAMES,
            PARTITIONS: str(self.spark.sparkContext.defaultParallelism),
        }


def to_parquet(
    rows: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Append a stream to a Parquet table."""
    writer = (
        rows.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    return StreamJob(rows.sparkSession, writer, checkpoint)


def to_daily_table(changes: DataFrame, path: str, checkpoint: str) -> StreamJob:
    """Append a stream to a Parquet table partitioned by the UTC date of ``start_time``."""
    return to_parquet(with_day(changes), path, checkpoint, [DAY_COLUMN])


def to_console(rows: DataFrame, checkpoint: str) -> StreamJob:
    """Print every row of each batch without truncation."""

    def print_batch(batch: DataFrame, batch_id: int) -> None:
        print_rows(batch, f"Batch: {batch_id}")

    writer = observe_output_count(rows).writeStream.foreachBatch(print_batch)
    return StreamJob(rows.sparkSession, writer, checkpoint)


def to_foreach_batch(
    rows: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    output_mode: str = "append",
) -> StreamJob:
    """Call ``handler(batch, label)`` for each micro-batch.

    The label is an idempotency key: it stays the same when a batch is replayed after a crash and
    is otherwise unique, even if the stream is restarted with a new checkpoint.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch, f"{query_id}-{batch_id:010d}")

    writer = rows.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return StreamJob(rows.sparkSession, writer, checkpoint)


@contextmanager
def _temporary_session_options(
    spark: SparkSession, defaults: Mapping[str, str], overrides: Mapping[str, str]
) -> Iterator[None]:
    original_conf = {
        name: spark.conf.get(name, None) for name in (*defaults, *overrides)
    }
    updates = {
        name: defaults[name] for name in defaults if original_conf[name] is None
    } | dict(overrides)
    try:
        for name, value in updates.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name in updates:
            if original_conf[name] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_conf[name])
