"""Document quality scoring using ordinal regression on hashed text features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    create_map,
    inline,
    lit,
    sqrt,
    xxhash64,
)

from trendlens.llm.batches import add_columns, text_bytes
from trendlens.llm.boosting import sigmoid
from trendlens.llm.hashing import alphanumeric_words, hash_words
from trendlens.llm.ordinal import SparseMatrix, fit_ordinal
from trendlens.sources.scratch import materialize

# Feature layout: hashed words, byte frequencies, then length and repetition threshold indicators.
_WORD_HASH_BUCKETS = 1 << 20
_WORD_COUNT_THRESHOLDS = np.array([1, 5, 10, 20, 40, 80, 160])
_DISTINCT_RATIO_THRESHOLDS = np.array([0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9])
_NUM_FEATURES = (
    _WORD_HASH_BUCKETS
    + 256
    + len(_WORD_COUNT_THRESHOLDS)
    + len(_DISTINCT_RATIO_THRESHOLDS)
)
_MIN_DOC_FREQUENCY = 3


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model with shared weights and increasing thresholds between adjacent ``grades``."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        most_examples: int = 10_000,
        max_features: int = 1024,
        penalty: float = 1.0,
    ) -> QualityModel:
        """Train on the ``docs`` whose ``doc_id`` has an integer ``grade`` in ``ratings``.

        Uses a uniform sample of at most ``most_examples`` rated documents and the ``max_features``
        features most associated with the grade. The product of these limits bounds the number of
        values collected to the driver. A document with multiple ratings uses the lowest, and null
        ids and grades are dropped. With a single distinct grade the model always predicts it; with
        none it predicts null.
        """
        examples = materialize(
            _with_features(_sample_rated_documents(docs, ratings, most_examples))
        )
        labels = examples.select("doc_id", "grade").toArrow().sort_by("doc_id")
        grades, levels, counts = np.unique(
            labels["grade"], return_inverse=True, return_counts=True
        )
        weights = np.zeros(_NUM_FEATURES, np.float32)
        if len(grades) < 2:
            return cls(grades, weights, np.empty(0))

        features_df = examples.select(
            "doc_id", "grade", inline(arrays_zip("slot", "value"))
        )
        ranked_df = _rank_features(
            features_df, dict(zip(grades.tolist(), counts.tolist()))
        )
        selected_df = materialize(ranked_df.limit(max_features))
        entries = (
            features_df.join(broadcast(selected_df), "slot")
            .select("doc_id", "slot", "value")
            .toArrow()
        )
        indices, scales = (
            column.to_numpy()
            for column in selected_df.toArrow().sort_by("slot").columns
        )

        rows = np.searchsorted(labels["doc_id"], entries["doc_id"])
        columns = np.searchsorted(indices, entries["slot"])
        matrix = SparseMatrix(
            rows, columns, entries["value"].to_numpy() * scales[columns], len(indices)
        )
        coefficients, thresholds = fit_ordinal(matrix, levels, penalty)
        weights[indices] = coefficients * scales
        return cls(grades, weights, thresholds)

    def grade(
        self, docs: DataFrame, least_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Score ``text``, adding ``expected_grade``, ``tail_probability`` and ``kept`` columns.

        ``tail_probability`` is P(grade >= ``least_grade``), and ``kept`` is true when it is at
        least ``min_probability``. A model with no grades gives null scores and marks all rows kept.

        Texts are never truncated, and null is treated as empty. All rows, including duplicates,
        are preserved, as are input columns unless an output column has the same name.
        """

        def predict_batch(texts: pa.Array) -> tuple:
            if not len(self.grades):
                return [None] * len(texts), [None] * len(texts), [True] * len(texts)
            features = map(_extract_features, texts.to_pylist())
            scores = np.array(
                [self.weights.take(indices) @ values for indices, values in features]
            )
            cumulative_probs = sigmoid(self.thresholds - scores[:, None])
            probs = np.diff(cumulative_probs, axis=1, prepend=0.0, append=1.0)
            tail_probs = probs[:, self.grades >= least_grade].sum(axis=1).clip(0, 1)
            return probs @ self.grades, tail_probs, tail_probs >= min_probability

        output_schema = "expected_grade double, tail_probability double, kept boolean"
        return add_columns(docs, text_bytes(), output_schema, predict_batch)


def _extract_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return sparse feature indices and values. Words and bytes use sqrt(relative frequency)."""
    words = hash_words(alphanumeric_words(text))
    buckets, counts = np.unique(
        (words % _WORD_HASH_BUCKETS).astype(np.int32), return_counts=True
    )
    bigrams = np.sort(words[1:] * np.uint64(3) + words[:-1])
    distinct_ratio = (np.count_nonzero(bigrams[1:] != bigrams[:-1]) + 1) / max(
        len(bigrams), 1
    )
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        len(text), 1
    )
    dense_features = np.concatenate(
        [
            np.sqrt(byte_freqs),
            len(words) < _WORD_COUNT_THRESHOLDS,
            distinct_ratio < _DISTINCT_RATIO_THRESHOLDS,
        ]
    )
    nonzero = np.flatnonzero(dense_features)
    values = np.concatenate(
        [np.sqrt(counts / max(len(words), 1)), dense_features[nonzero]],
        dtype=np.float32,
    )
    return (
        np.concatenate([buckets, _WORD_HASH_BUCKETS + nonzero], dtype=np.int32),
        values,
    )


def _sample_rated_documents(
    docs: DataFrame, ratings: DataFrame, sample_size: int
) -> DataFrame:
    sampled_ratings = materialize(
        ratings.select("doc_id", col("grade").cast("int"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(sample_size)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_ratings), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))


def _with_features(examples: DataFrame) -> DataFrame:
    def featurize_batch(texts: pa.Array) -> list:
        return list(zip(*map(_extract_features, texts.to_pylist())))

    output_schema = "slot array<int>, value array<float>"
    return add_columns(examples, text_bytes(), output_schema, featurize_batch).drop(
        "text"
    )


def _rank_features(features_df: DataFrame, grade_counts: dict[int, int]) -> DataFrame:
    """Rank features by the fraction of their variance explained by the grade (eta squared).

    ``scale`` standardizes each feature and shrinks it according to that fraction, so weaker
    features are regularized more heavily.
    """
    num_docs = sum(grade_counts.values())
    grade_count = create_map(
        *(lit(part) for entry in grade_counts.items() for part in entry)
    )[col("grade")]
    mean_correction = F.sum("sum") ** 2 / num_docs
    explained_ratio = col("between") / col("spread")
    return (
        features_df.groupBy("slot", "grade")
        .agg(
            count("*").alias("documents"),
            F.sum("value").alias("sum"),
            F.sum(col("value") ** 2).alias("squares"),
        )
        .groupBy("slot")
        .agg(
            F.sum("documents").alias("documents"),
            (F.sum(col("sum") ** 2 / grade_count) - mean_correction).alias("between"),
            (F.sum("squares") - mean_correction).alias("spread"),
        )
        .filter((col("documents") >= _MIN_DOC_FREQUENCY) & (col("between") > 1e-9))
        .orderBy(F.round(explained_ratio, 9).desc(), "slot")
        .select("slot", sqrt(explained_ratio * num_docs / col("spread")).alias("scale"))
    )
