"""Tests for ordinal regression parameter recovery and grading of held-out synthetic texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.builders import rows
from tests.llm.texts import make_documents_df, table, generate_words
from trendlens.llm.ordinal import SparseMatrix, fit_ordinal
from trendlens.llm.quality import QualityModel

GRADES = (1, 3, 4)


def make_ratings_df(spark, records):
    return table(spark, "doc_id bigint, grade int", records)


def generate_graded_text(rng, grade, num_words=80):
    words = generate_words(rng, num_words)
    if grade == 3:
        words += rng.choices(["rotter", "cad", "bounder"], k=num_words // 16)
    return "!! ".join(words).upper() if grade == 1 else " ".join(words)


def test_fit_ordinal_recovers_weights_and_thresholds():
    rng = np.random.default_rng(1)
    features = rng.random((20_000, 3)) * (rng.random((20_000, 3)) < 0.6)
    levels = np.searchsorted(
        [-1, 0.5, 2], features @ [3, -2, 0] + rng.logistic(size=20_000)
    )
    indices = np.nonzero(features)
    weights, thresholds = fit_ordinal(
        SparseMatrix(*indices, features[indices], 3), levels, penalty=0.01
    )
    assert weights == pytest.approx([3, -2, 0], abs=0.15)
    assert thresholds == pytest.approx([-1, 0.5, 2], abs=0.1)


def test_predicts_grades_of_held_out_documents(spark):
    rng = random.Random(2)
    true_grades = rng.choices(GRADES, k=900)
    texts = [generate_graded_text(rng, grade) for grade in true_grades]
    edge_cases = [
        (None, None),
        (None, ""),
        (None, generate_graded_text(rng, 4, 100_000)),
        (0, texts[0]),
    ]
    docs_df = make_documents_df(spark, [*enumerate(texts), *edge_cases])
    ratings = [*enumerate(true_grades[:600]), (0, 9), (1, None), (None, 2), (5000, 7)]
    model = QualityModel.fit(
        docs_df, make_ratings_df(spark, ratings), most_examples=500
    )
    assert (
        model.grades.tolist() == list(GRADES)
        and model.thresholds[0] < model.thresholds[1]
    )

    predictions = rows(
        model.grade(docs_df, 4), "doc_id", "expected_grade", "tail_probability", "kept"
    )
    assert len(predictions) == 904
    assert all(
        1 <= round(grade, 9) <= 4 and 0 <= tail_prob <= 1
        for _, grade, tail_prob, _ in predictions
    )
    held_out = predictions[-300:]
    assert (
        np.mean([abs(grade - true_grades[doc_id]) for doc_id, grade, *_ in held_out])
        < 0.1
    )
    assert (
        np.mean(
            [is_kept == (true_grades[doc_id] == 4) for doc_id, *_, is_kept in held_out]
        )
        > 0.98
    )
    assert rows(model.grade(make_documents_df(spark, []), 4)) == []


@pytest.mark.parametrize(
    "rated, expected", [([], (None, None, True)), ([(1, 2)], (2, 0, False))]
)
def test_handles_fewer_than_two_distinct_grades(spark, rated, expected):
    docs_df = make_documents_df(spark, [(1, "text")])
    graded_df = QualityModel.fit(docs_df, make_ratings_df(spark, rated)).grade(
        docs_df, least_grade=3
    )
    assert rows(graded_df, "expected_grade", "tail_probability", "kept") == [expected]
