"""Vectorised hashing of words and n-grams."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_ALPHANUMERIC = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def alphanumeric_words(text: bytes) -> list[bytes]:
    """Lower-case A-Z and split on non-alphanumeric ASCII characters."""
    return text.translate(_ALPHANUMERIC).split()


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Hash each byte string to 64 bits."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngram_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Compute a polynomial hash of each window of ``size`` consecutive 64-bit values."""
    n_windows = max(len(values) - size + 1, 0)
    hashes = values[:n_windows].copy()
    for offset in range(1, size):
        hashes *= GOLDEN_GAMMA
        hashes += values[offset : offset + n_windows]
    return hashes


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of ``width`` hashes, by their low 32 bits.

    Ties resolve to the leftmost index, so the selection depends only on the window's contents.
    """
    if len(hashes) < width:
        return np.empty(0, np.int64)
    keys = (hashes.astype(np.int64) << 32) | np.arange(len(hashes))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width += step
    return keys & 0xFFFFFFFF


def offsets_from_sizes(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start index of every window that fits between two consecutive ``offsets``."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return np.arange(counts.sum()) + np.repeat(
        offsets[:-1] - offsets_from_sizes(counts)[:-1], counts
    )
