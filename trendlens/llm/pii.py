"""PII detection and redaction using only built-in Spark functions.

Loose patterns generate candidate spans, which may overlap. Boosted trees compiled to SQL score
each candidate on its format and context, and a calibrated per-kind threshold filters them. Spans
matching a strict base format are always reported. Detection and redaction are projections, so they
need no shuffle and no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat,
    create_map,
    element_at,
    exists,
    explode_outer,
    expr,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from trendlens.functions.arrays import let, scan_left
from trendlens.llm.boosting import ObliviousTree, fit_boosted_trees, calibrate, sigmoid
from trendlens.llm.corpus import unique_column_name
from trendlens.llm.paging import paged_substring, split_into_pages
from trendlens.llm.pii_candidates import candidates
from trendlens.llm.pii_formats import KINDS

_HOLDOUT_INTERVAL = 4


@dataclass(frozen=True)
class PiiDetector:
    """Boosted-tree PII classifier with sigmoid calibration and per-kind probability thresholds."""

    trees: list[ObliviousTree]
    slope: float
    shift: float
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        labeled_df: DataFrame,
        false_negative_cost: float = 1.5,
        max_candidates: int = 100_000,
    ) -> PiiDetector:
        """Train on ``text`` and ground-truth ``spans`` (``kind``, ``start`` and ``end``).

        Uses a sample of at most ``max_candidates`` candidates. Candidates from a quarter of the
        texts are held out to calibrate the scores and select minimum-cost thresholds, weighting a
        false negative as ``false_negative_cost`` false positives. Null spans are treated as empty.
        """
        match = col("found")
        is_positive = exists(
            "spans",
            lambda s: (s.kind == match.kind)
            & (s.start == match.start)
            & (s.end == match.end),
        )
        rows = (
            labeled_df.select(
                "text", "spans", explode_outer(candidates("text")).alias("found")
            )
            .filter(~match.is_base)
            .select(
                xxhash64("text"),
                match.kind,
                match.features,
                is_positive.eqNullSafe(True),
            )
            .toDF("draw", "kind", "features", "label")
            .orderBy("draw", "kind", "features", "label")
            .take(max_candidates)
        )
        if len({row.label for row in rows if row.draw % _HOLDOUT_INTERVAL}) < 2:
            raise ValueError(
                "The annotated texts must yield both true and false proposals"
            )
        text_hashes, kinds, features, labels = map(np.array, zip(*rows))
        is_holdout = text_hashes % _HOLDOUT_INTERVAL == 0
        trees = fit_boosted_trees(features[~is_holdout], labels[~is_holdout])

        kinds, labels = kinds[is_holdout], labels[is_holdout]
        margins = sum(tree.predict(features[is_holdout]) for tree in trees)
        slope, shift = calibrate(margins, labels)
        probs = sigmoid(slope * margins + shift)
        thresholds = {
            kind: _min_cost_threshold(
                probs[kinds == kind], labels[kinds == kind], false_negative_cost
            )
            for kind in KINDS
        }
        return cls(trees, slope, shift, thresholds)

    def detect(self, docs: DataFrame, output_col: str = "spans") -> DataFrame:
        """Add the PII spans found in ``text``, sorted by start offset and then ``KINDS`` order.

        Each span has ``kind``, ``start``, ``end`` (exclusive), ``is_base`` and ``probability``.
        Offsets are in code points. Model-predicted spans nested inside another span are dropped.

        Texts are never truncated, and null or empty text has no spans. All rows, including
        duplicates, and all other columns are preserved. An existing ``output_col`` is overwritten.
        """
        margin_sql = " + ".join(tree.sql("c.features") for tree in self.trees)
        prob_sql = f"1 / (1 + exp(-({self.slope}D * ({margin_sql}) + {self.shift}D)))"
        scored = expr(
            f"transform(`{output_col}`, c -> named_struct('kind', c.kind, 'start', c.start, "
            f"'end', c.end, 'is_base', c.is_base, 'probability', if(c.is_base, 1D, {prob_sql})))"
        )
        thresholds = create_map(
            *(lit(part) for entry in self.thresholds.items() for part in entry)
        )
        accepted = F.filter(
            scored, lambda s: s.is_base | (s.probability >= thresholds[s.kind])
        )
        sorted_spans = _sort_spans_by(
            _drop_nested_spans(accepted),
            lambda span: (span.start, array_position(lit(list(KINDS)), span.kind)),
        )
        return docs.withColumn(output_col, candidates("text")).withColumn(
            output_col, sorted_spans
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

        Overlapping spans collapse into the first span's placeholder. Null text and text without
        spans are unchanged. All rows and other columns are preserved.
        """
        spans_col = unique_column_name(docs, "spans")
        redacted = let(col(spans_col), lambda spans: _redact_spans(col("text"), spans))
        return self.detect(docs, spans_col).withColumn("text", redacted).drop(spans_col)


def _min_cost_threshold(
    probs: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the minimum-cost threshold, breaking ties by distance to the Bayes-optimal one."""

    def cost(threshold: float) -> tuple[float, float]:
        predicted = probs >= threshold
        error_cost = (
            false_negative_cost * (labels & ~predicted).sum()
            + (predicted & ~labels).sum()
        )
        return error_cost, abs(threshold - 1 / (1 + false_negative_cost))

    return min((step / 20 for step in range(2, 19)), key=cost)


def _sort_spans_by(
    spans: Column, key_fn: Callable[[Column], tuple[Column, ...]]
) -> Column:
    keyed = transform(spans, lambda span: struct(*key_fn(span), span.alias("span")))
    return transform(sort_array(keyed), lambda entry: entry.span)


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum end offset before each span, followed by the overall maximum."""
    return scan_left(transform(spans, lambda span: span.end), greatest)


def _drop_nested_spans(spans: Column) -> Column:
    def prune(sorted_spans: Column) -> Column:
        return let(
            _running_max_end(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans, lambda s, i: s.is_base | (s.end > max_ends[i])
            ),
        )

    return let(
        _sort_spans_by(spans, lambda s: (s.start, -s.end, ~s.is_base, -s.probability)),
        prune,
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    def rewrite(pages: Column, max_ends: Column) -> Column:
        def gap_with_placeholder(span: Column, i: Column) -> Column:
            placeholder = concat(lit("<"), upper(span.kind), lit(">"))
            return when(
                span.start >= max_ends[i],
                concat(paged_substring(pages, max_ends[i], span.start), placeholder),
            )

        suffix = paged_substring(pages, element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, gap_with_placeholder), ""), suffix)

    redacted = let(
        split_into_pages(text),
        lambda pages: let(_running_max_end(spans), lambda ends: rewrite(pages, ends)),
    )
    return when(size(spans) > 0, redacted).otherwise(text)
