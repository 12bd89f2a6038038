"""Tests that Arrow batches are size-limited without truncating or dropping any text."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql.functions import lit, repeat

from trendlens.llm.batches import BATCH_BYTES, BATCH_BYTES_CONF_KEY, limit_arrow_batches


def collect_batch_lengths(session, n_rows, length):
    def get_text_lengths(batches):
        for batch in batches:
            yield pa.record_batch(
                {"lengths": [[len(text) for text in batch["text"].to_pylist()]]}
            )

    texts_df = session.range(n_rows, numPartitions=1).select(
        repeat(lit("a"), length).alias("text")
    )
    return [
        row.lengths
        for row in texts_df.mapInArrow(
            get_text_lengths, "lengths array<bigint>"
        ).collect()
    ]


def test_batch_exceeds_limit_by_at_most_one_row(spark):
    session = spark.newSession()
    length = BATCH_BYTES // 8
    limit_arrow_batches(session)
    batches = collect_batch_lengths(session, 40, length)
    assert max(map(sum, batches)) <= BATCH_BYTES + length
    assert [text_length for batch in batches for text_length in batch] == [length] * 40


def test_oversized_text_is_not_truncated(spark):
    session = spark.newSession()
    length = 2 * BATCH_BYTES
    limit_arrow_batches(session)
    assert collect_batch_lengths(session, 2, length) == [[length], [length]]


def test_preserves_user_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONF_KEY, "1000000")
    limit_arrow_batches(session)
    assert session.conf.get(BATCH_BYTES_CONF_KEY) == "1000000"
