"""Exact substring deduplication using a distributed merge sort of suffixes.

Each task sorts the sampled suffixes of its texts into runs (see ``suffix_runs``) and partitions
them by a hash of their first bytes. The partitions are front-coded, shuffled and merged with loser
trees. This yields a sparse suffix array and its longest common prefix (LCP) lengths, which identify
the duplicates. Hashes only sample and partition suffixes: every removal is verified byte by byte.

Per-task memory does not grow with the corpus. Each run is deduplicated before the shuffle, so
duplicates are sent only once per run. By default one shuffle sorts 50 GB of text, and each
additional level a thousand times more. Hot anchors, which occur in many different contexts (such
as in a boilerplate line), are detected first and partitioned by the whole window to avoid skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    bit_or,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    inline,
    length,
    lit,
    pmod,
    shiftright,
    size,
    substring,
    unhex,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from trendlens.functions.arrays import let
from trendlens.llm.batches import batch_by_size, limit_arrow_batches, text_bytes
from trendlens.llm.corpus import deduplicate_by_id
from trendlens.llm.hashing import mix64
from trendlens.llm.spans import total_length, merge_spans
from trendlens.llm.suffix_runs import (
    ANCHOR_BYTES,
    MAX_WINDOW_BYTES,
    RunMerger,
    Suffixes,
    anchor_keys,
    find_repeats,
    front_code,
    partition_keys,
    sample,
    sort,
)
from trendlens.operators import joins
from trendlens.sources.scratch import materialize

_PIECE_BYTES = 48 * 1024
_MOST_CROWDED_ANCHORS = 1_000_000
_SIEVE_CELLS = 1 << 19

# Messages are grouped for merging by cohort (a group of runs) and shard (a hash partition of their
# suffixes). Each holds either a run or ranges that are already known to be duplicates.
_RANGE = pa.struct([("doc_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])
_MESSAGE = pa.schema(
    {
        "cohort": pa.int64(),
        "shard": pa.int64(),
        "run": pa.binary(),
        "ranges": pa.list_(_RANGE),
    }
)


@dataclass(frozen=True)
class SortLimits:
    """Tuning parameters for the sort. None of them affects the result.

    A run holds about ``run_suffixes`` suffixes and is split into at most ``fan_out`` partitions. A
    level is added when a merge would otherwise exceed ``merge_suffixes`` suffixes, of about 200
    bytes each. Hot anchors are estimated by sampling one in ``probe_every`` documents.
    """

    run_suffixes: int = 100_000
    merge_suffixes: int = 1_500_000
    fan_out: int = 1024
    probe_every: int = 64


def remove_repeats(
    docs: DataFrame, window: int = 100, limits: SortLimits = SortLimits()
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that also occurs earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same one.
    Substrings may overlap, never cross documents, and are matched against the original input.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (maximal removed byte ranges, 0-based
    and end-exclusive) and ``kept``, which is binary because a removal can split a character.

    Texts are never truncated, and null is treated as empty. Rows are deduplicated by ``doc_id``,
    keeping the maximum text. Rows with a null id are excluded from matching and keep their full
    text. Other columns are ignored. Empty input returns no rows.
    """
    if not ANCHOR_BYTES < window <= MAX_WINDOW_BYTES:
        raise ValueError(
            f"A window has {ANCHOR_BYTES + 1} to {MAX_WINDOW_BYTES} bytes, not {window}"
        )
    docs = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))
    texts = docs.select("doc_id", text_bytes().alias("text"))
    ranges = _find_repeated_ranges(
        texts.where(col("doc_id").isNotNull()), window, limits
    )
    removals = materialize(merge_spans(ranges, ["doc_id"]))

    spans = coalesce("spans", array())
    return _join_removal_spans(texts, removals).select(
        "doc_id",
        length("text").cast("long").alias("n_bytes"),
        total_length(spans).alias("n_removed"),
        spans.alias("spans"),
        _remove_spans(col("text"), spans).alias("kept"),
    )


def _join_removal_spans(texts: DataFrame, removals: DataFrame) -> DataFrame:
    """Left-join the materialized removal spans, broadcasting them if they are small.

    Otherwise a bitmap filter on their ids (at most 8 MiB) lets unaffected texts skip the shuffle.
    As the bitmap fills up, false positives increase and fewer texts skip it.
    """
    if joins.is_within_size_limit(removals, joins.BROADCAST_BYTES):
        return texts.join(broadcast(removals), "doc_id", "left")
    cell_index = pmod(shiftright(xxhash64("doc_id"), 6), lit(_SIEVE_CELLS))
    bit_mask = expr("shiftleft(1L, int(xxhash64(doc_id) & 63))")
    bitmap = materialize(
        removals.groupBy(cell_index.alias("cell")).agg(bit_or(bit_mask).alias("bits"))
    )
    is_bit_set = (cell_index == col("cell")) & (col("bits").bitwiseAND(bit_mask) != 0)
    candidates, unaffected = (
        texts.join(broadcast(bitmap), is_bit_set, how) for how in ("semi", "anti")
    )
    return candidates.join(removals, "doc_id", "left").unionByName(
        unaffected, allowMissingColumns=True
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the spans, via hex because ``array_join`` only accepts strings."""

    def concat_gaps(content: Column) -> Column:
        def slice_as_hex(start: Column, end: Column) -> Column:
            return F.hex(substring(content, start + 1, end - start))

        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], length(content))
        return unhex(array_join(zip_with(starts, ends, slice_as_hex), ""))

    return when(size(spans) == 0, text).otherwise(let(text, concat_gaps))


def _find_repeated_ranges(
    texts: DataFrame, window: int, limits: SortLimits
) -> DataFrame:
    limit_arrow_batches(texts.sparkSession)
    plan = _DistributedMergeSort.of(texts, window, limits)
    schema = from_arrow_schema(_MESSAGE)
    # Sort the input so that a retried task emits the same messages.
    messages = texts.sortWithinPartitions("doc_id").mapInArrow(plan.first_runs, schema)
    for level in range(1, plan.levels + 1):
        messages = messages.groupBy("cohort", "shard").applyInArrow(
            plan.merger(level), schema
        )
    return messages.select(inline("ranges"))


@dataclass(frozen=True)
class _DistributedMergeSort:
    """A merge sort in which each level merges ``fan`` cohorts and splits into ``fan`` shards."""

    window: int
    run_suffixes: int
    levels: int
    fan: int
    crowded: np.ndarray

    @classmethod
    def of(
        cls, texts: DataFrame, window: int, limits: SortLimits
    ) -> _DistributedMergeSort:
        total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
        # This assumes the anchor density of a plain hash, so it is an overestimate.
        estimated_suffixes = 2 * total_bytes / (window - ANCHOR_BYTES + 2)
        min_tasks = 4 * texts.sparkSession.sparkContext.defaultParallelism
        min_merges = max(estimated_suffixes / limits.merge_suffixes, min_tasks)
        levels = math.ceil(math.log(min_merges, limits.fan_out))
        # Given that many levels, keep each merge as close to the run size as the fan-out allows.
        target_merges = max(estimated_suffixes / limits.run_suffixes, min_merges)
        fan_out = min(math.ceil(target_merges ** (1 / levels)), limits.fan_out)
        hot_anchors = _estimate_hot_anchors(texts, window, limits)
        return cls(window, limits.run_suffixes, levels, fan_out, hot_anchors)

    def first_runs(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _sorted_runs(batches, self.window, self.run_suffixes, self.crowded):
            id_hashes = mix64(run.entries["doc_id"].astype(np.uint64)).view(np.int64)
            cohort = int((id_hashes + run.entries["anchor"]).sum()) % self.fan ** (
                self.levels - 1
            )
            yield from self._messages(run, cohort, level=0)

    def merger(self, level: int):
        def merge_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            run_merger = RunMerger(self.window)
            duplicate_ranges = pa.array([], _RANGE)
            for batch in batches:
                cohort = batch["cohort"][0].as_py() // self.fan
                duplicate_ranges = pa.concat_arrays(
                    [duplicate_ranges, batch["ranges"].flatten()]
                )
                for encoded_run in batch["run"].drop_null().to_pylist():
                    run_merger.add(encoded_run)
            # Partitioning must not depend on the input order, which can change on a retry.
            yield self._ranges_message(duplicate_ranges, cohort, level)
            for run in run_merger.stretches(self.run_suffixes):
                yield from self._messages(run, cohort, level)

        return merge_group

    def _messages(
        self, run: Suffixes, cohort: int, level: int
    ) -> Iterator[pa.RecordBatch]:
        """Emit a run's duplicate ranges and, except at the last level, its remaining suffixes."""
        columns, rows = find_repeats(run)
        ranges = pa.StructArray.from_arrays(columns, fields=list(_RANGE))
        yield self._ranges_message(ranges, cohort, level)
        if level < self.levels:
            target_shards = partition_keys(run, self.crowded)[rows] % self.fan ** (
                level + 1
            )
            order = np.argsort(target_shards, kind="stable")
            shards, starts = np.unique(target_shards[order], return_index=True)
            partitions = (
                rows[order[start:end]] for start, end in pairwise([*starts, len(rows)])
            )
            encoded_runs = [front_code(run.take(partition)) for partition in partitions]
            cohorts = [cohort] * len(encoded_runs)
            empty_ranges = [[]] * len(encoded_runs)
            yield pa.record_batch(
                [cohorts, shards, encoded_runs, empty_ranges], _MESSAGE
            )

    def _ranges_message(
        self, ranges: pa.StructArray, cohort: int, level: int
    ) -> pa.RecordBatch:
        """Route known duplicate ranges to a next-level merge, which passes them through."""
        doc_ids = ranges.field("doc_id").to_numpy().astype(np.uint64)
        shard = int(mix64(doc_ids).sum()) % self.fan ** (level + 1)
        range_list = pa.ListArray.from_arrays([0, len(ranges)], ranges)
        message = pa.record_batch([[cohort], [shard], [None], range_list], _MESSAGE)
        return message if len(ranges) else message.slice(0, 0)


def _sorted_runs(
    batches: Iterable[pa.RecordBatch],
    window: int,
    run_suffixes: int,
    hot_anchors: np.ndarray,
) -> Iterator[Suffixes]:
    documents = (
        (doc_id.as_py(), text.as_py())
        for batch in batches
        for doc_id, text in zip(*batch.columns)
    )
    chunks = (
        (doc_id, offset, text[offset : offset + _PIECE_BYTES + window - 1])
        for doc_id, text in documents
        for offset in range(0, len(text) - window + 1, _PIECE_BYTES)
    )
    samples = (
        sample(chunk_batch, window, hot_anchors)
        for chunk_batch in batch_by_size(
            chunks, lambda chunk: len(chunk[2]), _PIECE_BYTES
        )
    )
    return map(
        sort,
        batch_by_size(samples, lambda suffixes: len(suffixes.entries), run_suffixes),
    )


def _estimate_hot_anchors(
    texts: DataFrame, window: int, limits: SortLimits
) -> np.ndarray:
    """Estimate which anchors would each fill a merge, returning at most a million keys (8 MB)."""

    def extract_anchor_keys(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for run in _sorted_runs(
            batches, window, limits.run_suffixes, np.empty(0, np.int64)
        ):
            yield pa.record_batch({"key": anchor_keys(run.heads)[find_repeats(run)[1]]})

    hot_anchors = (
        texts.where(pmod(xxhash64("doc_id"), lit(limits.probe_every)) == 0)
        .mapInArrow(extract_anchor_keys, "key bigint")
        .groupBy("key")
        .count()
        .where(col("count") * limits.probe_every > limits.run_suffixes)
        .orderBy(desc("count"), "key")
        .limit(_MOST_CROWDED_ANCHORS)
    )
    return np.sort(hot_anchors.toArrow()["key"].to_numpy())
