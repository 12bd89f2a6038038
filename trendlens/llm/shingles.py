"""Word shingling, LSH banding with one-permutation MinHash, and exact Jaccard verification."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from trendlens.llm.hashing import GOLDEN_GAMMA, ngram_hashes, hash_words, mix64

NUM_BINS = 256

_BIN_SHIFT = 56
_BIN_STARTS = np.arange(NUM_BINS, dtype=np.uint64) << _BIN_SHIFT
_COLUMN_BLOCK_SIZE = 2048


def _build_probe_table() -> np.ndarray:
    """Build the densification table: ``[source, bin]`` packs the probe rank and the source index.

    Each bin probes itself first, then the other bins in its own pseudorandom order.
    """
    sort_keys = mix64(
        np.arange(1, NUM_BINS * NUM_BINS + 1, dtype=np.uint64) * GOLDEN_GAMMA
    ).reshape(NUM_BINS, NUM_BINS)
    np.fill_diagonal(sort_keys, 0)
    probe_ranks = sort_keys.argsort(axis=0).argsort(axis=0)
    return (probe_ranks * NUM_BINS + np.arange(NUM_BINS)[:, None]).astype(np.uint16)


_PROBE_TABLE = _build_probe_table()


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose word shingles have a Jaccard similarity of at least ``percent``.

    LSH bands are as selective as possible while a pair exactly at the threshold shares no bucket
    with probability at most ``miss_rate``. More similar pairs have a far lower false negative rate.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-4

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the percentage must be from 1 to 100"
            )

    @property
    def band_bins(self) -> int:
        """The number of bins in a band."""
        miss_rates = {
            n: (1 - (self.percent / 100) ** n) ** (NUM_BINS // n)
            for n in range(1, NUM_BINS + 1)
        }
        return max(
            (bins for bins, rate in miss_rates.items() if rate <= self.miss_rate),
            default=1,
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles."""
        words = text.lower().split()
        shingle_size = min(self.shingle_words, max(len(words), 1))
        hashes = np.sort(mix64(ngram_hashes(hash_words(words), shingle_size)))
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def buckets(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return the LSH bucket keys, with one row per set and one column per band."""
        band_width = self.band_bins
        salted = mix64(
            np.array([minhash_signature(shingles) for shingles in sets]) + _BIN_STARTS
        )
        bands = salted[:, : NUM_BINS - NUM_BINS % band_width].reshape(
            len(sets), -1, band_width
        )
        return bands.sum(axis=2).view(np.int64)

    def links(self, sets: Sequence[np.ndarray], num_pivots: int) -> np.ndarray:
        """Return a boolean matrix of matches between the first ``num_pivots`` sets and all sets."""
        sizes = np.array([len(shingles) for shingles in sets])
        overlaps = _intersection_sizes(sets, sizes, num_pivots)
        return 100 * overlaps >= self.percent * (
            sizes[:num_pivots, None] + sizes - overlaps
        )


def minhash_signature(shingles: np.ndarray) -> np.ndarray:
    """Return the minimum hash in each bin of the hash range (Li et al., 2012).

    An empty bin takes the value of the first non-empty bin that it probes, which is the optimal
    densification of Shrivastava (2017).
    """
    if not len(shingles):
        return np.zeros(NUM_BINS, np.uint64)
    minima = shingles.take(shingles.searchsorted(_BIN_STARTS), mode="clip")
    is_filled = minima >> _BIN_SHIFT << _BIN_SHIFT == _BIN_STARTS
    return minima.take(_PROBE_TABLE[is_filled].min(axis=0) % NUM_BINS)


def _intersection_sizes(
    sets: Sequence[np.ndarray], sizes: np.ndarray, num_pivots: int
) -> np.ndarray:
    """Count overlaps with an incidence matrix product, using only shingles in two or more sets."""
    _, shingle_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    shared_mask = is_shared[shingle_ids]
    rows = np.repeat(np.arange(len(sets)), sizes)[shared_mask]
    blocks, columns = np.divmod(
        np.cumsum(is_shared)[shingle_ids[shared_mask]] - 1, _COLUMN_BLOCK_SIZE
    )
    overlaps = np.zeros((num_pivots, len(sets)), np.int64)
    for block in range(blocks.max(initial=-1) + 1):
        in_block = blocks == block
        matrix = np.zeros((len(sets), columns[in_block].max() + 1), np.float32)
        matrix[rows[in_block], columns[in_block]] = 1
        overlaps += (matrix[:num_pivots] @ matrix.T).astype(np.int64)
    return overlaps
