"""Encoding and decoding against the sentencepiece library."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import rows
from tests.llm.texts import make_documents_df, generate_text, table
from trendlens.llm.piece_codec import Decoder, Encoder
from trendlens.llm.piece_model import PieceModel
from trendlens.llm.pieces import DEFAULT_MODEL, PieceTokenizer

FRAGMENTS = [
    " ",
    "  ",
    "▁",
    "\n",
    "\r",
    "\0",
    "the",
    "a",
    "-",
    "=",
    "é",
    "梦",
    "🏳",
    "<s>",
    "\ufffd",
]
TEXTS = st.text() | st.lists(
    st.tuples(st.sampled_from(FRAGMENTS), st.integers(1, 70))
).map(lambda runs: "".join(fragment * count for fragment, count in runs))


@pytest.fixture(scope="module")
def content():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library(content):
    return sentencepiece.SentencePieceProcessor(model_proto=content)


@pytest.fixture(scope="module")
def codec(content):
    model = PieceModel.parse(content)
    return Encoder(model), Decoder(model)


@pytest.fixture(scope="module")
def tokenizer():
    return PieceTokenizer()


@settings(deadline=None, derandomize=True, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_encoder_matches_sentencepiece(codec, library, texts):
    assert codec[0](texts).to_pylist() == [library.encode(text) for text in texts]


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(ids=st.lists(st.integers(0, 3) | st.integers(0, 280) | st.integers(0, 31_999)))
def test_decoder_matches_sentencepiece(codec, library, ids):
    assert codec[1](pa.array([ids], pa.list_(pa.int32()))) == [library.decode(ids)]


def test_encodes_and_decodes_all_rows_without_truncation(spark, tokenizer, library):
    long_text = generate_text(random.Random(1), 300_000)
    texts = [
        None,
        "",
        " ",
        "  two  spaces ",
        "a" * 30_000,
        " " * 1000,
        "ᚠ🏳\0",
        long_text,
    ]
    texts += ["same", "same"]
    records = [*enumerate(texts), (9, "same"), (None, "no id")]
    docs = make_documents_df(spark, records)
    actual = rows(tokenizer.round_trip(docs), "doc_id", "ids", "decoded", "result")
    expected_ids = {doc_id: library.encode(text or "") for doc_id, text in records}
    assert len(actual) == len(records)
    assert all(
        row[1:] == (expected_ids[row[0]], library.decode(expected_ids[row[0]]), "extra")
        for row in actual
    )
    decoded_df = tokenizer.decode(tokenizer.encode(docs.filter("doc_id < 7")))
    assert rows(decoded_df, "doc_id", "ids", "decoded", "result") == actual[1:8]


def test_decodes_null_lists_as_empty_and_invalid_ids_as_null(spark, tokenizer):
    ids_df = table(
        spark, "n int, ids array<bigint>", enumerate([None, [], [None], [-1], [2**40]])
    )
    decoded = [text for _, text in rows(tokenizer.decode(ids_df), "n", "decoded")]
    assert decoded == ["", "", None, None, None]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert rows(tokenizer.round_trip(make_documents_df(spark, []))) == []


def test_sentencepiece_mismatch_fails_job(spark, monkeypatch):
    monkeypatch.setattr(
        Encoder, "__call__", lambda self, texts: pa.array([[5]] * len(texts))
    )
    with pytest.raises(Exception, match="differs from the sentencepiece library"):
        PieceTokenizer().encode(make_documents_df(spark, [(1, "text")])).collect()


def test_rejects_model_with_unsupported_feature(content):
    model_with_custom_piece = content + b"\n\x07\n\x03<x>\x18\x04"
    with pytest.raises(ValueError, match="custom pieces"):
        PieceModel.parse(model_with_custom_piece)
