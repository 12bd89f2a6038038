"""Paginated console output for DataFrames of any size."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat_ws, lit, replace

PAGE_ROWS = 1_000
PAGES_PER_FETCH = 100

_SEPARATOR = " | "
_CODEC, _LEVEL = "zstd", 9


def print_rows(rows: DataFrame, title: str) -> None:
    """Print one untruncated line per row, sorted as text, repeating the header on each page.

    Executors format, sort and compress the rows. The driver fetches two partitions of compressed
    blocks at a time and decompresses one block at a time.
    """
    header = _SEPARATOR.join(rows.columns)
    num_columns = len(rows.columns)
    record = concat_ws("\n", *(_format_cell(rows[name]) for name in rows.columns)).cast(
        "binary"
    )
    print(title)
    with _cache_and_count(rows.select(record.alias("record"))) as (records, row_count):
        if not row_count:
            return
        num_partitions = math.ceil(row_count / (PAGE_ROWS * PAGES_PER_FETCH))
        sorted_df = records.repartitionByRange(
            num_partitions, "record"
        ).sortWithinPartitions("record")
        with _cache_and_count(_compress_batches(sorted_df, num_columns)) as (blocks, _):
            for size, block in blocks.toLocalIterator(prefetchPartitions=True):
                lines = _decompress_block(size, block, num_columns)
                for page_start in range(0, len(lines), PAGE_ROWS):
                    print(
                        header,
                        "\n".join(lines[page_start : page_start + PAGE_ROWS]),
                        sep="\n",
                    )


def _format_cell(value: Column) -> Column:
    """Format a value as a string, escaping line breaks so that newlines can delimit cells."""
    text = coalesce(value.cast("string"), lit("NULL"))
    for line_break, escaped in (("\n", r"\n"), ("\r", r"\r")):
        text = replace(text, lit(line_break), lit(escaped))
    return text


def _compress_batches(records: DataFrame, num_columns: int) -> DataFrame:
    """Compress each Arrow batch in column-major order, which keeps similar values together."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec(_CODEC, _LEVEL)
        for batch in batches:
            cells = b"\n".join(batch["record"].to_numpy(zero_copy_only=False)).split(
                b"\n"
            )
            text = b"\n".join(
                b"\n".join(cells[column::num_columns]) for column in range(num_columns)
            )
            block = codec.compress(text, asbytes=True)
            yield pa.RecordBatch.from_pydict({"size": [len(text)], "block": [block]})

    return records.mapInArrow(compress, "size bigint, block binary")


def _decompress_block(size: int, block: bytes, num_columns: int) -> list[str]:
    cells = (
        pa.decompress(block, size, _CODEC, asbytes=True)
        .decode(errors="replace")
        .split("\n")
    )
    num_rows = len(cells) // num_columns
    return [_SEPARATOR.join(cells[row::num_rows]) for row in range(num_rows)]


@contextmanager
def _cache_and_count(rows: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Materialize all partitions in parallel and yield the cached DataFrame and its row count."""
    rows.persist()
    try:
        yield rows, rows.count()
    finally:
        rows.unpersist()
