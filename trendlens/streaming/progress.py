"""Per-batch progress metrics for streaming queries."""

from __future__ import annotations

import threading
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from trendlens.streaming.clock import from_stream_time

_OUTPUT_METRIC_NAME = "output"
_TIMEOUT_SECONDS = 120
_LOG_SCHEMA = pa.schema(
    {
        "batch_id": pa.int64(),
        "rows_read": pa.int64(),
        "rows_emitted": pa.int64(),
        "rows_in_state": pa.int64(),
        "late_rows_dropped": pa.int64(),
        "watermark": pa.string(),
    }
)


def observe_output_count(df: DataFrame) -> DataFrame:
    """Attach an observed metric that reports each batch's output row count."""
    return df.observe(_OUTPUT_METRIC_NAME, count("*").alias("rows"))


class BatchProgressLog(StreamingQueryListener):
    """Query listener that records metrics for each batch completed within its ``with`` block.

    ``rows_emitted`` requires :func:`observe_output_count`. ``late_rows_dropped`` is Spark's count
    of partial aggregates that arrived after their window had closed.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._batches = defaultdict(list)
        self._ended = set()
        self._news = threading.Condition()

    def __enter__(self) -> BatchProgressLog:
        self._spark.streams.addListener(self)
        return self

    def __exit__(self, *exc_info) -> None:
        self._spark.streams.removeListener(self)

    def table(self, query: StreamingQuery) -> DataFrame:
        """Return the metrics for all batches of a stopped query. Call inside the ``with`` block."""
        with self._news:
            if not self._news.wait_for(
                lambda: query.runId in self._ended, _TIMEOUT_SECONDS
            ):
                raise TimeoutError(
                    "The end of the query was not reported, so its log may be short"
                )
        log_df = self._spark.createDataFrame(
            pa.Table.from_pylist(self._batches[query.runId], _LOG_SCHEMA)
        )
        return log_df.withColumn(
            "watermark", from_stream_time(col("watermark").cast("timestamp"))
        )

    def onQueryStarted(self, event) -> None:
        """Ignore start events, which carry no metrics."""

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        state_operators = event.progress.stateOperators
        watermark = progress.eventTime.get("watermark", "1970")
        self._batches[str(progress.runId)].append(
            {
                "batch_id": progress.batchId,
                "rows_read": progress.numInputRows,
                "rows_emitted": progress.observedMetrics.get(
                    _OUTPUT_METRIC_NAME, {"rows": None}
                )["rows"],
                "rows_in_state": sum(op.numRowsTotal for op in state_operators),
                "late_rows_dropped": sum(
                    op.numRowsDroppedByWatermark for op in state_operators
                ),
                # Spark reports the epoch until a row advances the watermark.
                "watermark": None if watermark.startswith("1970") else watermark,
            }
        )

    def onQueryTerminated(self, event) -> None:
        with self._news:
            self._ended.add(str(event.runId))
            self._news.notify_all()
