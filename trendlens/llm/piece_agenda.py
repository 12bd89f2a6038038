"""The byte-pair encoding (BPE) merge step: merge adjacent symbols in score order.

Each segment tracks the merge rank of its adjacent pairs. The lowest-ranked pair is merged
(leftmost on ties) and the two resulting pairs are ranked, repeating until no merge applies.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd

from trendlens.llm.piece_model import NORMAL, PieceModel

ABSORBED = -1
_NO_MERGE_RANK = np.iinfo(np.int32).max

# Up to this many symbols, a linear scan of the pair ranks is cheaper than maintaining a heap.
_SHORT_SEGMENT_LENGTH = 40


class MergeTable:
    """Lookup table from each mergeable pair of pieces to its merge rank and merged piece id."""

    def __init__(self, model: PieceModel):
        ids = model.ids_of(NORMAL)
        ranks = np.unique(-np.array(model.scores), return_inverse=True)[1].tolist()
        self._base = len(model.pieces)
        self._table = {
            ids[piece[:split]] * self._base
            + ids[piece[split:]]: (ranks[merged_id], merged_id)
            for piece, merged_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self._pairs = pd.Index(list(self._table), dtype=np.int64)
        # The last entry is a sentinel for missing pairs, for which the index lookup returns -1.
        entries = np.array(
            [*self._table.values(), (_NO_MERGE_RANK, ABSORBED)], np.int32
        )
        self._ranks, self._merged = entries.T.copy()

    def apply(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Merge within each segment given by ``bounds``; vacated positions hold ``ABSORBED``."""
        starts, lengths = bounds[:-1], np.diff(bounds)
        merged = self._merge_short(symbols, starts, lengths)
        for start, end in zip(
            starts[lengths > _SHORT_SEGMENT_LENGTH],
            bounds[1:][lengths > _SHORT_SEGMENT_LENGTH],
        ):
            merged[start:end] = self._merge_long(symbols[start:end].tolist())
        return merged

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * self._base + right
        return self._pairs.get_indexer(keys.ravel()).reshape(keys.shape)

    def _merge_short(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ):
        """Merge short segments in vectorized batches of equal length, longest first."""
        result = np.full_like(symbols, ABSORBED)
        offsets = starts[:0]
        rows = np.empty((0, _SHORT_SEGMENT_LENGTH), np.int32)
        ranks = np.empty((0, _SHORT_SEGMENT_LENGTH - 1), np.int32)
        for width in range(_SHORT_SEGMENT_LENGTH, 1, -1):
            columns = np.arange(width)
            new_offsets = starts[lengths == width]
            new_rows = symbols[new_offsets[:, None] + columns]
            offsets = np.concatenate([offsets, new_offsets])
            rows = np.concatenate([rows, new_rows])
            new_ranks = self._ranks[self._find(new_rows[:, :-1], new_rows[:, 1:])]
            ranks = np.concatenate([ranks, new_ranks])

            best = ranks.argmin(axis=1)
            active = ranks[np.arange(len(rows)), best] != _NO_MERGE_RANK
            result[offsets[~active, None] + columns] = rows[~active]
            offsets = offsets[active]
            rows = rows[active]
            ranks = ranks[active]
            best = best[active]

            idx = np.arange(len(rows))
            rows[idx, best + 1] = self._merged[
                self._find(rows[idx, best], rows[idx, best + 1])
            ]
            keep_mask = columns != best[:, None]
            rows = rows[keep_mask].reshape(len(idx), width - 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(len(idx), width - 2)
            for pair_idx in (best - 1, best):
                row = np.flatnonzero((pair_idx >= 0) & (pair_idx < width - 2))
                col = pair_idx[row]
                ranks[row, col] = self._ranks[
                    self._find(rows[row, col], rows[row, col + 1])
                ]
        result[offsets] = rows[:, 0]
        result[starts[lengths == 1]] = symbols[starts[lengths == 1]]
        return result

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Merge one segment using a min-heap, skipping entries invalidated by earlier merges."""
        end = len(symbols)
        prev_idx = list(range(-1, end))
        next_idx = list(range(1, end + 1))
        heap = []

        def push_pair(left: int, right: int) -> None:
            if left >= 0 and right < end:
                pair = symbols[left], symbols[right]
                if entry := self._table.get(pair[0] * self._base + pair[1]):
                    heapq.heappush(heap, (entry[0], left, right, pair, entry[1]))

        for left in range(end):
            push_pair(left, left + 1)
        while heap:
            _, left, right, pair, merged_id = heapq.heappop(heap)
            if (symbols[left], symbols[right]) == pair:
                symbols[left], symbols[right] = merged_id, ABSORBED
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_pair(prev_idx[left], left)
                push_pair(left, next_idx[left])
        return symbols
