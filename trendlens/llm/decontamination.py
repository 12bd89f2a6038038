"""Benchmark contamination detection using winnowing (Schleimer et al., 2003).

Each word window is fingerprinted by its minimum-hash k-gram. Identical windows select the same
k-gram, so joining document and benchmark fingerprints finds every shared window. Each match is
then extended word by word in both directions, which makes the result exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    inline,
    lit,
    pmod,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    xxhash64,
    zip_with,
)

from trendlens.llm.batches import add_columns, text_bytes
from trendlens.llm.corpus import unique_column_name
from trendlens.llm.hashing import (
    alphanumeric_words,
    offsets_from_sizes,
    ngram_hashes,
    hash_words,
    mix64,
    sliding_argmin,
    window_starts,
)
from trendlens.llm.spans import total_length, merge_spans
from trendlens.operators.joins import broadcast_if_small, join_lookup_table
from trendlens.sources.scratch import materialize

# Each fingerprint includes the context words its windows can cover, nearest first.
_FINGERPRINTS_SCHEMA = (
    "prints array<struct<width:int,hash:bigint,position:int,"
    "gram:binary,before:array<binary>,after:array<binary>>>"
)
_BITMAP_BITS_PER_FINGERPRINT = 1024
_MAX_BITMAP_BITS = 1 << 27


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 6
) -> DataFrame:
    """Report the word spans in each row of ``docs`` that overlap with ``benchmark`` items.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A
    window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. A
    word matches if it is part of an occurrence of a window. ``gram_words`` only affects performance.

    The output columns are ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, ``spans`` (maximal
    runs of matched words, zero-based, end-exclusive), ``item_ids`` (distinct, sorted) and
    ``contaminated``.

    Texts are never truncated. Null or empty text has no words, an empty benchmark matches nothing,
    and empty ``docs`` returns no rows. Rows with a duplicate or null ``doc_id`` are each evaluated
    on their own text. An item with a null id still matches but is omitted from ``item_ids``. Other
    columns are ignored.
    """
    if min(window_words, gram_words) < 1:
        raise ValueError("Windows and grams need at least one word")
    item_fingerprints = materialize(
        _benchmark_fingerprints(benchmark, window_words, gram_words)
    )
    doc_fingerprints = materialize(
        _document_fingerprints(
            docs, _FingerprintFilter.of(item_fingerprints), gram_words
        )
    )

    item_ids = sort_array(collect_set("item_id")).alias("item_ids")
    matches = merge_spans(
        _extend_matches(doc_fingerprints, item_fingerprints), ["doc"], item_ids
    )
    spans = coalesce("spans", array())
    return doc_fingerprints.join(matches, "doc", "left").select(
        "doc.*",
        "n_words",
        total_length(spans).alias("n_hit"),
        spans.alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        (size(spans) > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    report = find_contamination(docs, benchmark, window_words).filter("contaminated")
    key_col = unique_column_name(docs, "leaked")
    contaminated_keys = materialize(
        report.select(struct("doc_id", "text_hash").alias(key_col)).distinct()
    )
    return docs.join(
        broadcast_if_small(contaminated_keys),
        _document_key() == col(key_col),
        "left_anti",
    )


def _document_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("text_hash"))


@dataclass(frozen=True)
class _FingerprintFilter:
    """Prefilter holding the benchmark's window widths and a fingerprint bitmap of at most 16 MiB.

    Removes nearly all fingerprints of uncontaminated text before the join. A very large benchmark
    only increases the false positive rate.
    """

    widths: list[int]
    cells: np.ndarray

    @classmethod
    def of(cls, item_fingerprints: DataFrame) -> _FingerprintFilter:
        n_fingerprints, widths = item_fingerprints.agg(
            count("*"), collect_set("width")
        ).first()
        n_cells = (
            min(n_fingerprints * _BITMAP_BITS_PER_FINGERPRINT, _MAX_BITMAP_BITS) // 64
            + 1
        )
        nonzero_cells = (
            item_fingerprints.groupBy(
                pmod(shiftright("hash", 6), lit(n_cells)).alias("cell")
            )
            .agg(expr("bit_or(shiftleft(1L, int(hash & 63)))").alias("bits"))
            .toArrow()
        )
        cells = np.zeros(n_cells, np.int64)
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return cls(sorted(widths), cells)

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        return (self.cells[(hashes >> 6) % len(self.cells)] >> (hashes & 63)) & 1 == 1


class _TokenizedBatch:
    """A batch of tokenised texts, stored as a flat word list with per-text offsets."""

    def __init__(self, texts: list[bytes]):
        words_per_text = [alphanumeric_words(text) for text in texts]
        self.counts = [len(words) for words in words_per_text]
        self._words = list(chain.from_iterable(words_per_text))
        self._hashes, self._bounds = hash_words(self._words), offsets_from_sizes(
            self.counts
        )

    def winnow(
        self, width: int, gram_words: int, prefilter: _FingerprintFilter | None = None
    ) -> Iterator[tuple[int, tuple]]:
        """Yield ``(text index, fingerprint)`` pairs for the windows of ``width`` words."""
        gram_size = min(gram_words, width)
        context_size = width - gram_size
        hashes = mix64(ngram_hashes(self._hashes, gram_size) + np.uint64(width)).view(
            np.int64
        )
        positions = sliding_argmin(hashes, context_size + 1)[
            window_starts(self._bounds, width)
        ]
        positions = positions[np.diff(positions, prepend=-1) > 0]
        if prefilter:
            positions = positions[prefilter.admits(hashes[positions])]
        text_indices = np.searchsorted(self._bounds, positions, side="right") - 1
        words = self._words
        offsets = self._bounds.tolist()
        for pos, text_idx, gram_hash in zip(
            positions.tolist(), text_indices.tolist(), hashes[positions].tolist()
        ):
            before = words[max(pos - context_size, offsets[text_idx]) : pos]
            after = words[pos + gram_size : min(pos + width, offsets[text_idx + 1])]
            gram = b" ".join(words[pos : pos + gram_size])
            yield text_idx, (
                width,
                gram_hash,
                pos - offsets[text_idx],
                gram,
                before[::-1],
                after,
            )


def _benchmark_fingerprints(
    benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    def fingerprint_text(text: bytes) -> list[tuple]:
        batch = _TokenizedBatch([text])
        width = max(min(window_words, batch.counts[0]), 1)
        return [fingerprint for _, fingerprint in batch.winnow(width, gram_words)]

    def fingerprint_batch(texts: pa.Array) -> list:
        return [[fingerprint_text(text) for text in texts.to_pylist()]]

    items = add_columns(
        benchmark.select("item_id", "text"),
        text_bytes(),
        _FINGERPRINTS_SCHEMA,
        fingerprint_batch,
    )
    fingerprints = items.select("item_id", inline("prints")).drop("position").distinct()
    return fingerprints.withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )


def _document_fingerprints(
    docs: DataFrame, prefilter: _FingerprintFilter, gram_words: int
) -> DataFrame:
    def fingerprint_batch(texts: pa.Array) -> tuple:
        batch = _TokenizedBatch(texts.to_pylist())
        fingerprints = [[] for _ in batch.counts]
        for width in prefilter.widths:
            for text_idx, fingerprint in batch.winnow(width, gram_words, prefilter):
                fingerprints[text_idx].append(fingerprint)
        return batch.counts, fingerprints

    texts = docs.select(_document_key().alias("doc"), "text")
    return add_columns(
        texts,
        text_bytes(),
        f"n_words bigint, {_FINGERPRINTS_SCHEMA}",
        fingerprint_batch,
    ).drop("text")


def _extend_matches(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    exploded = doc_fingerprints.select("doc", inline("prints"))
    joined = join_lookup_table(
        exploded,
        item_fingerprints,
        ["width", "hash", "gram"],
        ["doc", "position"],
        rows_stored=True,
    )
    gram_words = size(split(col("gram").cast("string"), " "))
    start = col("position") - _common_prefix_length("before", "item_before")
    end = col("position") + gram_words + _common_prefix_length("after", "item_after")
    return (
        joined.filter(col("item_before").isNotNull())
        .select("doc", "item_id", "width", start.alias("start"), end.alias("end"))
        .filter(col("end") - col("start") >= col("width"))
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the common prefix of two word arrays."""
    is_equal = zip_with(left_col, right_col, lambda a, b: coalesce(a == b, lit(False)))
    return array_position(array_append(is_equal, False), False) - 1
