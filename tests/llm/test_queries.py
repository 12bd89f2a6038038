"""Tests for the hashes and counts reported by the built-in corpus jobs. All PII is synthetic."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from tests.builders import rows
from tests.llm.texts import table
from trendlens.llm import queries
from trendlens.llm.corpus import SCHEMAS


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes documents and optional benchmark items, then runs a job."""

    def write_and_run(job, texts, benchmark=()):
        for name, records in (
            ("documents", enumerate(texts)),
            ("benchmark", benchmark),
        ):
            table(spark, SCHEMAS[name], records).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        return rows(job(spark, str(tmp_path)))

    return write_and_run


def test_token_ids_are_hashed_as_decimal_strings(run):
    assert run(queries.piece_round_trip, [None, "the a"]) == [
        (0, 0, sha256(""), sha256("")),
        (1, 2, sha256("272,264"), sha256("the a")),
    ]


def test_item_ids_are_sorted_lexicographically(run):
    assert run(
        queries.benchmark_overlap, [None, "a b c"], [(9, "a"), (10, "A, b")]
    ) == [
        (0, 0, 0, 0, sha256(""), False),
        (1, 3, 2, 2, sha256("10,9"), True),
    ]


def test_text_is_hashed_after_substring_deduplication(run):
    assert run(queries.repeated_substrings, [None, "<" + "a" * 101 + ">"]) == [
        (0, 0, 0, 0, sha256("")),
        (1, 103, 100, 1, sha256("<a>")),
    ]


def test_spans_with_same_start_are_sorted_by_kind(run):
    base_spans = "email:2:14,ip:2:9"
    assert run(queries.personal_data, [None, "🏳 1.2.3.4@b.cd, SSN 900-12-3456"]) == [
        (0, 0, 0, 0, 0, sha256(""), ""),
        (1, 1, 1, 0, 0, sha256(base_spans), f"{base_spans},ssn:20:31"),
    ]


def test_language_id_is_accurate_on_held_out_documents(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    predictions_df = queries.document_languages(spark, sample_dir).join(
        docs_df, "doc_id"
    )
    actual = rows(predictions_df, "doc_id", "held_out", "lang", "lang_pred")
    assert all(
        is_held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, is_held_out, *_ in actual
    )
    correct = [
        lang == lang_pred for _, is_held_out, lang, lang_pred in actual if is_held_out
    ]
    assert sum(correct) > 0.97 * len(correct)


def test_quality_filter_separates_clean_from_low_quality_and_toxic(
    spark, sample_dir, tmp_path
):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labels_df.filter("doc_id % 4 > 0").write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    graded_df = queries.quality_grades(spark, str(tmp_path))
    held_out = graded_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id").collect()
    correct = [row.kept == (row.quality > row.toxic) for row in held_out]
    assert sum(correct) > 0.9 * len(correct)
