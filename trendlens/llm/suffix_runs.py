"""Sorted runs of suffixes: sampling, front coding, merging and duplicate detection.

A window is a substring of the minimum length that counts as a duplicate. Its anchor is the start of
its minimizer (the lowest-ranked 32-byte substring), so equal windows have their anchors at the same
offset. Only suffixes that start at anchors are sorted. Each represents the consecutive windows that
share its anchor: its head extends from the anchor to the end of the last window, and its lead
extends back to the start of the first.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from trendlens.llm.hashing import (
    offsets_from_sizes,
    hash_words,
    mix64,
    sliding_argmin,
    window_starts,
)
from trendlens.llm.loser_tree import merge_runs

ANCHOR_BYTES = 32
MAX_WINDOW_BYTES = 1000

# "shared" is the length of the head's longest common prefix (LCP) with the previous head.
_ENTRY_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("anchor", "<i4"),
        ("head", "<i2"),
        ("lead", "<i2"),
        ("shared", "<i2"),
    ]
)


class Suffixes(NamedTuple):
    """Parallel arrays with one row per suffix: positions and lengths, heads, and reversed leads."""

    entries: np.ndarray
    heads: np.ndarray
    leads: np.ndarray

    def take(self, rows: np.ndarray) -> Suffixes:
        """Copy the given rows."""
        return Suffixes(*(array.take(rows, axis=0) for array in self))


def sample(
    chunks: Sequence[tuple[int, int, bytes]], window: int, hot_anchors: np.ndarray
) -> Suffixes:
    """Sample suffixes from text chunks, each given as ``(doc_id, offset, bytes)``.

    For ``hot_anchors``, each window gets its own suffix so that it can be partitioned separately.
    """
    doc_ids, offsets, texts = zip(*chunks)
    max_lead = window - ANCHOR_BYTES
    padding = bytes(window)
    data = np.frombuffer(b"".join([padding, *texts, padding]), np.uint8)
    bounds = offsets_from_sizes([len(text) for text in texts]) + window
    starts = window_starts(bounds, window)
    anchors = sliding_argmin(_ranks(data), max_lead + 1)[starts]

    is_new_suffix = np.diff(anchors, prepend=-1) > 0
    if len(hot_anchors):
        keys = anchor_keys(
            sliding_window_view(data, ANCHOR_BYTES)[anchors[is_new_suffix]]
        )
        is_new_suffix |= _isin_sorted(keys, hot_anchors)[np.cumsum(is_new_suffix) - 1]
    first_window = np.flatnonzero(is_new_suffix)
    anchors = anchors[first_window]
    last_window = np.append(first_window[1:], len(starts)) - 1

    chunk_ids = np.searchsorted(bounds, anchors, side="right") - 1
    entries = np.zeros(len(anchors), _ENTRY_DTYPE)
    entries["doc_id"] = np.array(doc_ids)[chunk_ids]
    entries["anchor"] = anchors - bounds[chunk_ids] + np.array(offsets)[chunk_ids]
    entries["head"], entries["lead"] = (
        starts[last_window] + window - anchors,
        anchors - starts[first_window],
    )
    heads = sliding_window_view(data, window)[anchors]
    leads = sliding_window_view(data[::-1].copy(), max_lead)[len(data) - anchors]
    heads *= _prefix_mask(entries["head"], window)
    leads *= _prefix_mask(entries["lead"], max_lead)
    return Suffixes(entries, heads, leads)


def anchor_keys(heads: np.ndarray) -> np.ndarray:
    """Hash the first ``ANCHOR_BYTES`` bytes of each head."""
    keys = np.zeros(len(heads), np.uint64)
    for word in np.ascontiguousarray(heads[:, :ANCHOR_BYTES]).view("<u8").T:
        keys = mix64(keys ^ word)
    return keys.view(np.int64)


def partition_keys(suffixes: Suffixes, hot_anchors: np.ndarray) -> np.ndarray:
    """Return a partition key per suffix; suffixes that represent equal windows get the same key."""
    keys = anchor_keys(suffixes.heads)
    if len(hot_anchors):
        is_hot = _isin_sorted(keys, hot_anchors)
        windows = np.hstack([suffixes.heads[is_hot], suffixes.leads[is_hot]])
        keys[is_hot] = hash_words(windows).view(np.int64)
    return keys


def sort(parts: Sequence[Suffixes]) -> Suffixes:
    """Sort newly sampled suffixes into one run."""
    suffixes = Suffixes(*map(np.concatenate, zip(*parts)))
    # Padding makes heads that differ only in trailing zero bytes equal; the shorter must sort first.
    run = suffixes.take(
        np.lexsort([suffixes.entries["head"], _as_byte_strings(suffixes.heads)])
    )
    run.entries["shared"] = _lcp_with_previous(run)
    return run


def front_code(run: Suffixes) -> bytes:
    """Serialize and compress a run, omitting the prefix each head shares with the previous one."""
    entries = run.entries.copy()
    window = run.heads.shape[1]
    entries["shared"] = _lcp_with_previous(run)
    is_tail = _prefix_mask(entries["head"], window) & ~_prefix_mask(
        entries["shared"], window
    )
    sections = (
        len(entries).to_bytes(4, "little"),
        entries.view(np.uint8).reshape(len(entries), -1).T.tobytes(),
        run.heads[is_tail].tobytes(),
        run.leads[_prefix_mask(entries["lead"], run.leads.shape[1])].tobytes(),
    )
    compressor = zstandard.ZstdCompressor(level=1).compressobj(sum(map(len, sections)))
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    blocks = [
        compressor.compress(section) + compressor.flush(flush_mode)
        for section in sections
    ]
    return b"".join(blocks) + compressor.flush()


class RunMerger:
    """Buffers front-coded runs and merges their suffixes into sorted order.

    The runs stay front-coded. Only the output batch being read is decoded into rows, so a merge
    can be many times larger than a run.
    """

    def __init__(self, window: int) -> None:
        self._window = window
        self._entries = bytearray()
        self._tails = bytearray()
        self._leads = bytearray()
        self._firsts = [0]

    def add(self, encoded_run: bytes) -> None:
        """Add a run encoded by ``front_code``."""
        entries, tails, leads = _unpack_run(encoded_run)
        self._entries += entries.tobytes()
        self._tails += tails
        self._leads += leads
        self._firsts.append(self._firsts[-1] + len(entries))

    def stretches(self, batch_size: int) -> Iterator[Suffixes]:
        """Yield runs of about ``batch_size`` suffixes. Suffixes with equal anchors stay together."""
        max_lead = self._window - ANCHOR_BYTES
        self._leads += bytes(max_lead)
        all_entries = np.frombuffer(self._entries, _ENTRY_DTYPE)
        lead_starts = offsets_from_sizes(all_entries["lead"])
        lead_rows = sliding_window_view(np.frombuffer(self._leads, np.uint8), max_lead)
        for batch in _batch_by_anchor(
            self._in_order(all_entries), self._window, batch_size
        ):
            entries = all_entries.take(batch["row"])
            entries["shared"] = batch["shared"]
            heads = batch["head"].copy().view(np.uint8).reshape(-1, self._window)
            leads = lead_rows[lead_starts[batch["row"]]] * _prefix_mask(
                entries["lead"], max_lead
            )
            yield Suffixes(entries, heads, leads)

    def _in_order(self, entries: np.ndarray) -> Iterator[tuple[int, bytes, int]]:
        tails = self._tails
        lcp = memoryview(entries["shared"].copy())
        bounds = memoryview(offsets_from_sizes(entries["head"] - entries["shared"]))

        def read_run(start_row: int, end_row: int) -> zip:
            run_tails = (
                tails[start:end]
                for start, end in pairwise(bounds[start_row : end_row + 1])
            )
            return zip(lcp[start_row:end_row], run_tails, range(start_row, end_row))

        return merge_runs(
            [
                read_run(start_row, end_row)
                for start_row, end_row in pairwise(self._firsts)
            ]
        )


def find_repeats(run: Suffixes) -> tuple[list[np.ndarray], np.ndarray]:
    """Find the windows in a run that duplicate an earlier window in the same run.

    Returns the ranges they cover (document ids, starts and ends) and the indices of the rows that
    still represent a first occurrence. Two windows that start the same distance before their
    anchors are equal if their heads share a sufficiently deep LCP interval, and so do their leads.
    """
    window = run.heads.shape[1]
    matches_prev_anchor = run.entries["shared"] >= ANCHOR_BYTES
    rows = np.flatnonzero(matches_prev_anchor | np.roll(matches_prev_anchor, -1))
    entries = run.entries.take(rows)
    leads = run.leads.take(rows, axis=0)
    lead_order = np.argsort(_as_byte_strings(leads), kind="stable")
    head_lcp = entries["shared"].copy()
    lead_lcp = _common_prefix_lengths(leads[lead_order])

    head_rank = np.lexsort([entries["anchor"], entries["doc_id"]])
    lead_rank = np.argsort(lead_order)[head_rank]
    entries = entries.take(head_rank)
    min_distance = window - entries["head"]
    max_distance = entries["lead"].copy()
    duplicate_counts, nearest, farthest = np.zeros((3, len(rows)), np.int32)
    for distance in range(window - ANCHOR_BYTES + 1):
        candidates = np.flatnonzero(
            (min_distance <= distance) & (distance <= max_distance)
        )
        head_class = np.cumsum(head_lcp < window - distance)[head_rank[candidates]]
        lead_class = np.cumsum(lead_lcp < distance)[lead_rank[candidates]]
        duplicates = candidates[pd.Index(head_class << 32 | lead_class).duplicated()]
        nearest[duplicates[duplicate_counts[duplicates] == 0]] = distance
        farthest[duplicates] = distance
        duplicate_counts[duplicates] += 1

    has_duplicate = duplicate_counts > 0
    doc_ids = entries["doc_id"][has_duplicate]
    anchors = entries["anchor"][has_duplicate]
    ranges = _merge_ranges(
        doc_ids,
        anchors - farthest[has_duplicate],
        anchors - nearest[has_duplicate] + window,
    )
    redundant_rows = rows[head_rank[duplicate_counts > max_distance - min_distance]]
    return ranges, np.delete(np.arange(len(run.entries)), redundant_rows)


def _merge_ranges(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    """Merge overlapping or adjacent ranges; none are nested, as no two suffixes share a window."""
    order = np.lexsort([starts, doc_ids])
    doc_ids = doc_ids[order]
    starts = starts[order]
    ends = ends[order]
    is_range_start = np.ones(len(order), bool)
    is_range_start[1:] = (doc_ids[1:] != doc_ids[:-1]) | (starts[1:] > ends[:-1])
    return [
        doc_ids[is_range_start],
        starts[is_range_start],
        ends[np.roll(is_range_start, -1)],
    ]


def _ranks(data: np.ndarray) -> np.ndarray:
    """Rank the ``ANCHOR_BYTES`` substring at each position: open syncmers first, the rest by hash.

    An open syncmer (Edgar, 2021) is a string whose middle 4-gram has the minimum hash of all its
    byte 4-grams, and that hash is its rank. Open syncmers are well spaced, so fewer anchors are
    needed to cover all windows than with a plain hash.
    """
    gram_hashes = _mix_bits(np.ndarray(len(data) - 3, "<u4", data, strides=1))
    hashes, width = gram_hashes, 4
    while width < ANCHOR_BYTES:
        hashes = _mix_bits(hashes[:-width] * np.uint32(0x85EBCA6B) + hashes[width:])
        width *= 2
    min_positions = sliding_argmin(gram_hashes, ANCHOR_BYTES - 3)
    is_syncmer = (
        min_positions - np.arange(len(min_positions)) == (ANCHOR_BYTES - 4) // 2
    )
    return np.where(
        is_syncmer, gram_hashes.take(min_positions) >> 2, 1 << 30 | hashes >> 2
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * np.uint32(0x9E3779B1)
    return values ^ values >> 15


def _unpack_run(encoded_run: bytes) -> tuple[np.ndarray, bytes, bytes]:
    payload = zstandard.decompress(encoded_run)
    count = int.from_bytes(payload[:4], "little")
    byte_planes = np.frombuffer(
        payload, np.uint8, count * _ENTRY_DTYPE.itemsize, 4
    ).reshape(-1, count)
    entries = byte_planes.T.copy().view(_ENTRY_DTYPE).ravel()
    tails_offset = 4 + byte_planes.size
    leads_offset = tails_offset + int((entries["head"] - entries["shared"]).sum())
    return entries, payload[tails_offset:leads_offset], payload[leads_offset:]


def _batch_by_anchor(
    suffixes: Iterator[tuple], window: int, batch_size: int
) -> Iterator[np.ndarray]:
    """Read ``batch_size`` suffixes at a time, carrying the last anchor's over to the next batch."""
    dtype = [("shared", "i2"), ("head", f"S{window}"), ("row", "i8")]
    buffer = np.fromiter(islice(suffixes, batch_size), dtype)
    while len(next_batch := np.fromiter(islice(suffixes, batch_size), dtype)):
        if split_index := np.flatnonzero(buffer["shared"] < ANCHOR_BYTES)[-1]:
            yield buffer[:split_index]
        buffer = np.concatenate([buffer[split_index:], next_batch])
    if len(buffer):
        yield buffer


def _lcp_with_previous(run: Suffixes) -> np.ndarray:
    lengths = run.entries["head"]
    return np.minimum(
        _common_prefix_lengths(run.heads), np.minimum(lengths, np.roll(lengths, 1))
    )


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def _prefix_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    return np.tri(width + 1, width, -1, bool).take(lengths, axis=0)


def _as_byte_strings(rows: np.ndarray) -> np.ndarray:
    return rows.view(f"S{rows.shape[1]}").ravel()


def _isin_sorted(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    return sorted_keys.take(np.searchsorted(sorted_keys, keys), mode="clip") == keys
