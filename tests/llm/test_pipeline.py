"""End-to-end tests for the corpus pipeline. The texts and the email address are synthetic."""

from __future__ import annotations

import random

from pyspark.sql.functions import col, length

import corpus_pipeline
from tests.builders import rows
from tests.llm.texts import (
    add_conflicting_columns,
    replace_random_words,
    generate_text,
    table,
)
from trendlens.llm.corpus import SCHEMAS
from trendlens.llm.pieces import PieceTokenizer
from trendlens.sources.scratch import materialize


def write_tables(spark, data_dir, docs, benchmark):
    add_conflicting_columns(table(spark, SCHEMAS["documents"], docs)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, SCHEMAS["benchmark"], benchmark).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    clean_text = generate_text(rng, 200)
    question = generate_text(rng, 12)
    long_text = generate_text(rng, 50_000)
    pii_prefix = generate_text(rng, 60)
    texts = [
        clean_text,
        clean_text,
        replace_random_words(rng, clean_text, 1),
        None,
        "",
        "梦" * 9,
        f"{generate_text(rng, 40)} {question}",
    ]
    texts += [f"{pii_prefix} jo@example.org", long_text]
    docs = [
        (n, text, None if n in (0, 5) else "en", None, None)
        for n, text in enumerate(texts)
    ]
    docs += [docs[7], (None, clean_text, "en", "web", 1)]
    write_tables(spark, tmp_path, docs, [(1, question), (None, None)])

    current_df, doc_ids_by_stage = (
        spark.read.parquet(f"{tmp_path}/documents.parquet"),
        {},
    )
    input_dtypes = current_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert current_df.dtypes == input_dtypes
        previous_df, current_df = current_df, materialize(
            stage(spark, current_df, str(tmp_path))
        )
        doc_ids_by_stage[name] = [doc_id for (doc_id,) in rows(current_df, "doc_id")]

    assert doc_ids_by_stage == {
        "language_id": [None, 0, 1, 2, 6, 7, 7, 8],
        "minhash_near_dedup": [None, 0, 6, 7, 8],
        "benchmark_decontamination": [None, 0, 7, 8],
        "pii": [None, 0, 7, 8],
        "sentencepiece": [None, 0, 7, 8],
    }
    assert rows(previous_df.select(col("n_chars") == length("text"))) == [(True,)] * 4
    assert rows(
        PieceTokenizer().decode(current_df), "doc_id", "lang", "decoded", "round_trips"
    ) == [
        (None, "en", clean_text, True),
        (0, "en", clean_text, True),
        (7, "en", f"{pii_prefix} <EMAIL>", True),
        (8, "en", long_text, True),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
