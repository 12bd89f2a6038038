"""Joins to materialized tables, with size-checked broadcasts and salting for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from trendlens.sources import folders
from trendlens.sources.scratch import materialize

# Maximum size of a broadcast table, in bytes of Parquet.
BROADCAST_BYTES = 8 * 1024 * 1024

# The most frequent keys are salted into buckets of about this many rows. Any key outside the top
# 10,000 holds at most 0.01% of the rows.
ROWS_PER_PIECE = 100_000
_BUSIEST_KEYS = 10_000


def join_lookup_table(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    strategy: str = "merge",
    rows_stored: bool = False,
) -> DataFrame:
    """Left-join a materialized lookup ``table`` that has few rows per join key.

    Broadcasts the table if its files are small, and falls back to :func:`salted_join` otherwise.
    Either way, no single task receives all the rows of a hot key.
    """
    if is_within_size_limit(table, BROADCAST_BYTES):
        return rows.join(broadcast(table), list(join_keys), "left")
    return salted_join(rows, table, join_keys, spread_by, strategy, rows_stored)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    strategy: str = "merge",
    rows_stored: bool = False,
) -> DataFrame:
    """Left-join a ``table`` of any size that has few rows per join key, salting hot keys.

    Rows with hot keys are salted by a hash of the ``spread_by`` columns, and the matching table
    rows are replicated for each salt. ``strategy`` is the join hint. Salting scans ``rows`` twice,
    so it is materialized first unless ``rows_stored`` indicates that it already is.
    """
    rows = rows if rows_stored else materialize(rows)
    key_hash = xxhash64(*join_keys)
    hot_keys = materialize(
        rows.groupBy(key_hash.alias("_key"))
        .agg(ceil(count("*") / ROWS_PER_PIECE).alias("_pieces"))
        .filter(col("_pieces") > 1)
        .orderBy(desc("_pieces"))
        .limit(_BUSIEST_KEYS)
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.join(broadcast(hot_keys), key_hash == col("_key"), "left")

    salt_count = coalesce("_pieces", lit(1))
    row_salt = pmod(xxhash64(*spread_by), salt_count).alias("_salt")
    exploded_salts = explode(sequence(lit(0), salt_count - 1)).alias("_salt")
    salted_rows = with_salt_count(rows).select(*rows.columns, row_salt)
    replicated_table = with_salt_count(table).select(*table.columns, exploded_salts)
    return salted_rows.join(
        replicated_table.hint(strategy), [*join_keys, "_salt"], "left"
    ).drop("_salt")


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialized table's files are small; for joins without skew."""
    return broadcast(table) if is_within_size_limit(table, BROADCAST_BYTES) else table


def is_within_size_limit(table: DataFrame, max_bytes: int) -> bool:
    """Return whether ``table`` is file-backed and its input files total at most ``max_bytes``."""
    files = table.inputFiles()
    cumulative_sizes = accumulate(
        folders.get_file_size(table.sparkSession, file) for file in files
    )
    return bool(files) and all(size <= max_bytes for size in cumulative_sizes)
