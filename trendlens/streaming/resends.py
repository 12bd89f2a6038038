"""Deduplication of sender retries in a message stream.

A message is a duplicate if an identical one, whether kept or dropped, arrived within the lookback
period. Spark's built-in deduplication cannot extend that period on a dropped duplicate, so time is
split into buckets of that length instead. Within a bucket, every occurrence after the first is a
duplicate. The first is a duplicate only if the last occurrence in the previous bucket is within
the lookback period. Both checks are plain aggregations, so duplicates are partially aggregated
before the shuffle and the watermark evicts old buckets.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    every,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
    when,
)

from trendlens.functions.durations import Duration, to_seconds
from trendlens.functions.times import shift_time
from trendlens.functions.windows import Windows
from trendlens.sources.tables import append_once
from trendlens.streaming.clock import (
    STREAM_TIME_COLUMN,
    from_stream_time,
    sliding_window,
    with_stream_watermark,
)
from trendlens.streaming.sinks import STATE_ON_DISK, StreamJob, to_foreach_batch

# No output waits for the watermark, so state eviction can be deferred to the next batch with data.
_NO_IDLE_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def deduplicate_messages(
    messages: DataFrame, path: str, checkpoint: str, within: Duration = "24 hours"
) -> StreamJob:
    """Append messages to ``path``, dropping duplicates within the ``within`` lookback period.

    Batches must arrive in ``received_at`` and ``message_id`` order. A message that arrives after
    its bucket has been evicted cannot be checked for duplicates and is kept. State is stored on
    disk.
    """

    def append_originals(batch: DataFrame, label: str) -> None:
        # Collect metrics during the write so only batches with unchecked messages need a second pass.
        coverage = Observation()
        all_have_timestamps = every(coalesce("judged", "received_at").isNotNull())
        observed_df = batch.observe(
            coverage,
            unix_micros(F.min("judged")).alias("judged_from"),
            (all_have_timestamps & (F.min("received_at") >= F.min("judged"))).alias(
                "all_judged"
            ),
        )
        append_once(_messages(observed_df, originals=True), path, label)
        if not coverage.get["all_judged"]:
            checked_from = lit(coverage.get["judged_from"])
            is_checked = (unix_micros("received_at") >= checked_from).eqNullSafe(True)
            unchecked_df = _messages(batch, originals=False).filter(~is_checked)
            append_once(unchecked_df, path, f"{label}-unjudged")

    # Union the messages with their deduplication results to keep payloads out of the state store.
    # Both branches reuse one shuffle, so the source is scanned once, and both end up partitioned by
    # ID. The results must come first: Spark renames the columns of a union's first branch, which
    # would prevent shuffle reuse if that branch were the messages.
    partitioned_df = messages.repartition("message_id")
    dedup_results = _find_original_messages(
        partitioned_df, to_seconds(within)
    ).repartition("message_id")
    combined_df = dedup_results.unionByName(
        partitioned_df, allowMissingColumns=True
    ).select(*messages.columns, "judged", "original")
    job = to_foreach_batch(
        combined_df, append_originals, checkpoint, output_mode="update"
    )
    return replace(job, options=_NO_IDLE_BATCHES | STATE_ON_DISK)


def _messages(batch: DataFrame, originals: bool) -> DataFrame:
    """Return the messages marked as original, or all other messages if ``originals`` is false."""
    is_original = count("original").over(Window.partitionBy("message_id")) > 0
    return (
        batch.withColumn("original", is_original)
        .filter(col("judged").isNull() & (col("original") == originals))
        .drop("judged", "original")
    )


def _find_original_messages(messages: DataFrame, lookback_seconds: int) -> DataFrame:
    """Return a stream of deduplication results per content hash and time bucket.

    ``judged`` is the bucket start and ``message_id`` identifies the first occurrence in the bucket.
    ``original`` is that ID, or null if the message is a duplicate. An ID may be emitted again in a
    later batch.
    """
    received_time = col(STREAM_TIME_COLUMN)
    content_hash = unhex(sha2(to_json(struct("time_text", "participants")), 256))
    in_current_bucket = received_time >= shift_time("window.start", lookback_seconds)
    is_original = coalesce(
        col("first")[STREAM_TIME_COLUMN] > col("covered_until"), lit(True)
    )
    digests = messages.select(
        content_hash.alias("content"), "received_at", "message_id"
    )
    return (
        with_stream_watermark(digests, "received_at", lookback_seconds)
        .withColumn(
            "window",
            sliding_window(
                STREAM_TIME_COLUMN, Windows(2 * lookback_seconds, lookback_seconds)
            ),
        )
        .groupBy("window", "content")
        .agg(
            F.min(when(in_current_bucket, struct(received_time, "message_id"))).alias(
                "first"
            ),
            F.max(
                when(~in_current_bucket, shift_time(received_time, lookback_seconds))
            ).alias("covered_until"),
        )
        .filter(col("first").isNotNull())
        .select(
            "first.message_id",
            shift_time(from_stream_time("window.start"), lookback_seconds).alias(
                "judged"
            ),
            when(is_original, col("first.message_id")).alias("original"),
        )
    )
