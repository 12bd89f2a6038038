"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. All filters use the same hash functions and are
stored with one bit per language in each cell, so the AND of an n-gram's cells is a bitmask of the
languages that contain it. The predicted language has the highest hit rate after correcting for
its filter's false positive rate.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc

from trendlens.llm.batches import (
    add_columns,
    limit_arrow_batches,
    slice_by_size,
    text_bytes,
)
from trendlens.llm.corpus import unique_column_name
from trendlens.llm.hashing import offsets_from_sizes, ngram_hashes, mix64
from trendlens.sources.scratch import materialize

UNDETERMINED = "und"

_MAX_MODEL_BYTES = 64 * 1024 * 1024
_WORD_SEPARATOR = ord(" ")
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


@dataclass(frozen=True)
class BloomFilterConfig:
    """N-gram orders, filter size (``2 ** cell_bits`` cells) and number of hash functions."""

    orders: tuple[int, ...] = (2, 4)
    cell_bits: int = 20
    probes: int = 3

    def cells(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the cell indices of the n-gram hashes, one array per hash function."""
        for multiplier in mix64(np.arange(1, self.probes + 1, dtype=np.uint64)) | 1:
            yield (hashes * multiplier >> 64 - self.cell_bits).view(np.int64)


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for ``languages``, most frequent first.

    Each plane packs eight filters into one byte per cell.
    """

    languages: list[str]
    planes: np.ndarray
    false_positive_rates: np.ndarray
    shape: BloomFilterConfig

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        min_frequency: float = 2e-6,
        min_ratio: float = 0.2,
        shape: BloomFilterConfig = BloomFilterConfig(),
    ) -> LanguageFilters:
        """Build the filters from the n-gram counts of every ``text`` with a non-null ``lang``.

        An n-gram is added to a language's filter if its relative frequency is at least
        ``min_frequency`` and at least ``min_ratio`` times its highest frequency in any language.
        The first threshold bounds the filter's load; the second excludes quoted and mislabelled
        text. Rows are not deduplicated. If no labelled text contains a letter, the model has no
        languages and every text is undetermined.
        """
        counts = materialize(_count_ngrams(docs, shape.orders))
        max_languages = 8 * _MAX_MODEL_BYTES >> shape.cell_bits
        totals_df = counts.groupBy("lang").agg(F.sum("count").alias("total"))
        totals = dict(totals_df.orderBy(desc("total"), "lang").take(max_languages + 1))
        if len(totals) > max_languages:
            raise ValueError(
                f"Filters of this size hold {max_languages} languages at most"
            )

        def build_filter(group: pa.Table) -> pa.Table:
            bits = np.zeros(1 << shape.cell_bits, bool)
            for cells in shape.cells(group["gram"].to_numpy().view(np.uint64)):
                bits[cells] = True
            return pa.table(
                {"lang": group["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
            )

        filters = (
            counts.join(broadcast(totals_df), "lang")
            .withColumn("share", col("count") / col("total"))
            .filter(col("share") >= min_frequency)
            .withColumn("best", F.max("share").over(Window.partitionBy("gram")))
            .filter(col("share") >= min_ratio * col("best"))
            .select("lang", "gram")
            .groupBy("lang")
            .applyInArrow(build_filter, "lang string, bits binary")
        )
        languages = list(totals)
        fp_rates = np.zeros(len(totals))
        planes = np.zeros(((len(languages) + 7) // 8, 1 << shape.cell_bits), np.uint8)
        for language, packed in filters.collect():
            lang_idx, bits = languages.index(language), np.unpackbits(
                np.frombuffer(packed, np.uint8)
            )
            planes[lang_idx // 8] |= bits << lang_idx % 8
            fp_rates[lang_idx] = bits.mean() ** shape.probes
        return cls(languages, planes, fp_rates, shape)

    def identify(
        self, docs: DataFrame, language_col: str = "lang_pred", score_col: str = "score"
    ) -> DataFrame:
        """Add the predicted language of each ``text``, scored by its corrected n-gram hit rate.

        The prediction uses the full text and no other column. Text that is null or has no letters
        gets ``und`` with score 0. Ties go to the language with more training text, then by name.
        All rows, including duplicates, are kept with their other columns. An existing column with
        the same name as an output column is replaced.
        """
        letter_mask = _build_letter_mask()
        schema = f"`{language_col}` string, `{score_col}` double"
        return add_columns(
            docs, text_bytes(), schema, lambda texts: self._decide(texts, letter_mask)
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.4) -> DataFrame:
        """Keep rows that score at least ``min_score`` in a known language.

        A null ``lang`` is filled with the prediction. A model with no languages cannot score
        anything, so it keeps every row whose text contains a letter.
        """
        if not self.languages:
            return docs.filter(col("text").rlike(r"\p{L}"))
        language_col = unique_column_name(docs, "lang_pred")
        score_col = unique_column_name(docs, "score")
        return (
            self.identify(docs, language_col, score_col)
            .filter((col(language_col) != UNDETERMINED) & (col(score_col) >= min_score))
            .withColumn("lang", coalesce("lang", language_col))
            .drop(language_col, score_col)
        )

    def _decide(self, texts: pa.Array, letter_mask: np.ndarray) -> tuple:
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        code_points, lengths = _normalize_texts(texts, letter_mask)
        hits = np.zeros((len(texts), 8 * len(self.planes)))
        totals = np.zeros((len(texts), 1))
        for order in self.shape.orders:
            cells = list(self.shape.cells(_hash_ngrams(code_points, lengths, order)))
            counts = np.maximum(lengths - order + 1, 0)
            row_offsets = np.repeat(256 * np.arange(len(texts)), counts)
            totals[:, 0] += counts
            for plane_idx, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce([plane.take(probe) for probe in cells])
                mask_counts = np.bincount(
                    row_offsets + masks, minlength=256 * len(texts)
                ).reshape(-1, 256)
                hits[:, 8 * plane_idx : 8 * plane_idx + 8] += (
                    mask_counts @ _BITS_OF_BYTE
                )

        fp_rates = self.false_positive_rates
        hit_rates = hits[:, : len(fp_rates)] / np.maximum(totals, 1)
        hit_rates = np.clip(
            (hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1
        )
        has_letter = lengths > 1
        predictions = np.where(
            has_letter, np.array(self.languages)[hit_rates.argmax(axis=1)], UNDETERMINED
        )
        return predictions.tolist(), hit_rates.max(axis=1) * has_letter


def _count_ngrams(docs: DataFrame, orders: tuple[int, ...]) -> DataFrame:
    limit_arrow_batches(docs.sparkSession)
    letter_mask = _build_letter_mask()

    def count_text_ngrams(texts: pa.Array) -> Iterator[pa.RecordBatch]:
        for chunk in slice_by_size(texts):
            code_points, lengths = _normalize_texts(chunk, letter_mask)
            for order in orders:
                hashes, counts = np.unique(
                    _hash_ngrams(code_points, lengths, order), return_counts=True
                )
                yield pa.record_batch({"gram": hashes.view(np.int64), "count": counts})

    def count_partition_ngrams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                for counts in count_text_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    yield counts.append_column(
                        "lang", pa.repeat(language, counts.num_rows)
                    )

    return (
        docs.filter(col("lang").isNotNull())
        .select(col("lang").cast("string"), text_bytes().alias("text"))
        .mapInArrow(count_partition_ngrams, "gram bigint, count bigint, lang string")
        .groupBy("gram", "lang")
        .agg(F.sum("count").alias("count"))
    )


def _build_letter_mask() -> np.ndarray:
    """Return a boolean mask, indexed by code point, that is true for letters."""
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def _normalize_texts(
    raw_texts: pa.Array, letter_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the normalised texts, and each text's length.

    Each text is reduced to lower-case words, separated and surrounded by single spaces.
    """
    texts = [
        f" {raw_text.decode(errors='replace').lower()} "
        for raw_text in raw_texts.to_pylist()
    ]
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    starts = offsets_from_sizes([len(text) for text in texts])[:-1]
    is_letter = letter_mask.take(code_points)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[starts] = True
    code_points = (code_points - _WORD_SEPARATOR) * is_letter + _WORD_SEPARATOR
    return code_points[keep_mask].astype(np.uint64), np.add.reduceat(
        keep_mask, starts, dtype=np.int64
    )


def _hash_ngrams(
    code_points: np.ndarray, lengths: np.ndarray, order: int
) -> np.ndarray:
    """Hash the n-grams that do not cross a text boundary."""
    hashes = ngram_hashes(code_points, order)
    crossing_starts = (np.cumsum(lengths)[:, None] - np.arange(1, order)).ravel()
    return np.delete(
        hashes,
        crossing_starts[(crossing_starts >= 0) & (crossing_starts < len(hashes))],
    )
