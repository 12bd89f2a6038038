"""Replay of historical data through a stream, for backfills and simulation."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    pmod,
    unix_date,
    unix_seconds,
    width_bucket,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from trendlens.functions.durations import Duration
from trendlens.functions.times import bucket_seconds, utc_week
from trendlens.sources import folders
from trendlens.sources.scratch import new_scratch_path
from trendlens.sources.tables import read_committed, stream_files, stream_table
from trendlens.streaming.sinks import StreamJob, to_parquet
from trendlens.streaming.sizing import tune_for_backlog, tune_for_deliveries

DELIVERY_COLUMN = "delivery"


class Backlog:
    """An input table that is fully available when its stream starts, so no rows are late."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str) -> None:
        self.spark = spark
        self._data_dir = data_dir
        self._name = name

    def stream(self) -> DataFrame:
        """Read the table as a stream."""
        return stream_table(self.spark, self._data_dir, self._name)

    def play(self, job: StreamJob) -> StreamingQuery:
        """Run ``job`` over the whole table, scaling the partition count to bound task size."""
        size_bytes = folders.get_total_size(
            self.spark, f"{self._data_dir}/{self._name}.parquet"
        )
        return tune_for_backlog(job, size_bytes).catch_up()


class Replay:
    """Replays ``rows`` into a stream's input folder, ordered by their integer ``delivery`` column.

    The rows are written once to a staging folder, with one partition per delivery. Each delivery
    is then moved in atomically, and the stream processes it and closes any eligible windows before
    the next one is moved.
    """

    def __init__(
        self, rows: DataFrame, inbox: str | None = None, file_format: str = "parquet"
    ) -> None:
        self.spark = rows.sparkSession
        self.inbox = inbox or new_scratch_path(self.spark, "inbox")
        self._file_format = file_format
        self._schema = rows.drop(DELIVERY_COLUMN).schema
        self._waiting = new_scratch_path(self.spark, "deliveries")
        rows.write.partitionBy(DELIVERY_COLUMN).format(file_format).save(self._waiting)
        folders.make_folder(self.spark, self.inbox)

    def stream(self) -> DataFrame:
        """Read the input folder as a stream of the original rows."""
        return stream_files(
            self.spark,
            self.inbox,
            self._schema,
            self._file_format,
            recursiveFileLookup=True,
        )

    def play(self, job: StreamJob) -> StreamingQuery:
        """Replay all pending deliveries in a single run of ``job``, then stop it.

        For a new checkpoint, the state partition count is sized for the largest batch.
        """
        size_bytes = max(
            self._largest_delivery(), folders.get_total_size(self.spark, self.inbox)
        )
        query = tune_for_deliveries(job, size_bytes, self._file_format).start()
        try:
            if folders.has_entries(self.spark, self.inbox):
                query.processAllAvailable()
            for _ in self._deliveries():
                query.processAllAvailable()
        finally:
            query.stop()
        return query

    def play_with_restarts(self, job: StreamJob) -> None:
        """Move each delivery in while ``job`` is stopped, then resume it from its checkpoint."""
        job = tune_for_backlog(job, self._largest_delivery(), self._file_format)
        for _ in self._deliveries():
            job.catch_up()

    def _largest_delivery(self) -> int:
        pending = folders.list_partition_folders(
            self.spark, self._waiting, DELIVERY_COLUMN
        )
        return max(
            (folders.get_total_size(self.spark, path) for path in pending.values()),
            default=0,
        )

    def _deliveries(self) -> Iterator[str]:
        pending = folders.list_partition_folders(
            self.spark, self._waiting, DELIVERY_COLUMN
        )
        for delivery_id in sorted(pending, key=int):
            folders.move_folder(
                self.spark, pending[delivery_id], f"{self.inbox}/delivery-{delivery_id}"
            )
            yield delivery_id


def capture_stream_output(
    stream: DataFrame, run_job: Callable[[StreamJob], object] = StreamJob.catch_up
) -> DataFrame:
    """Write a stream to a temporary Parquet table using ``run_job`` and read back the result."""
    scratch_dir = new_scratch_path(stream.sparkSession, "stream")
    run_job(to_parquet(stream, f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"))
    return read_committed(stream.sparkSession, f"{scratch_dir}/table", stream.schema)


def split_by_week(rows: DataFrame, time_col: str = "received_at") -> DataFrame:
    """Assign rows to one delivery per UTC week."""
    return rows.withColumn(DELIVERY_COLUMN, unix_date(utc_week(time_col)))


def split_by_period(
    rows: DataFrame, period: Duration, time_col: str = "received_at"
) -> DataFrame:
    """Assign rows to one delivery per epoch-aligned period, such as a UTC day."""
    return rows.withColumn(DELIVERY_COLUMN, bucket_seconds(time_col, period))


def split_by_quantiles(
    rows: DataFrame, num_deliveries: int, time_col: str
) -> DataFrame:
    """Assign rows to two or more similarly sized deliveries by approximate ``time_col`` quantile."""
    epoch_seconds = unix_seconds(time_col)
    quantiles = [n / num_deliveries for n in range(1, num_deliveries)]
    bounds = (
        rows.select(percentile_approx(epoch_seconds, quantiles, 100)).first()[0] or []
    )
    return rows.withColumn(
        DELIVERY_COLUMN,
        sum(((epoch_seconds > bound).cast("int") for bound in bounds), lit(0)),
    )


def split_by_cutoff(
    rows: DataFrame, cutoff: Column, time_col: str = "received_at"
) -> DataFrame:
    """Assign rows to two deliveries: before ``cutoff``, and at or after it."""
    return rows.withColumn(DELIVERY_COLUMN, (col(time_col) >= cutoff).cast("int"))


def split_by_time_slices(
    rows: DataFrame, num_slices: int, time_col: str = "received_at"
) -> DataFrame:
    """Assign rows to deliveries by dividing their time range into equal-width buckets."""
    epoch_seconds = unix_seconds(time_col)
    start, end = rows.select(F.min(epoch_seconds), F.max(epoch_seconds) + 1).first()
    return rows.withColumn(
        DELIVERY_COLUMN, width_bucket(epoch_seconds, lit(start), lit(end), num_slices)
    )


def split_by_hash(rows: DataFrame, num_deliveries: int, *columns: str) -> DataFrame:
    """Assign rows to deliveries by hashing ``columns``, for data with no arrival time."""
    return rows.withColumn(
        DELIVERY_COLUMN, pmod(xxhash64(*columns), lit(num_deliveries))
    )
