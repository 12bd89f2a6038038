"""SentencePiece encoding and decoding for DataFrames, validated against the library at runtime."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from trendlens.llm.batches import add_columns, text_bytes
from trendlens.llm.piece_codec import Decoder, Encoder
from trendlens.llm.piece_model import PieceModel

DEFAULT_MODEL = "piece_bpe_32k.model"

# The model is sent to every executor. Larger slices deduplicate more words before merging.
_MAX_MODEL_BYTES = 16 * 1024 * 1024
_SLICE_BYTES = 2 * 1024 * 1024


class PieceTokenizer:
    """Encodes and decodes text with a BPE model, row by row and without a shuffle.

    ``model_path`` defaults to ``DEFAULT_MODEL`` in the ``$TOKENIZER_DIR`` directory. In each Arrow
    slice, every ``check_every``-th row, starting with the first, is validated against the
    sentencepiece library, and any mismatch fails the job. Set it to 1 to validate all rows.

    All rows, including duplicates, are preserved, as are input columns unless an output column has
    the same name. Texts are never truncated. An empty input produces an empty DataFrame.
    """

    def __init__(self, model_path: str | None = None, check_every: int = 32):
        if check_every < 1:
            raise ValueError("check_every must be at least 1")
        proto = Path(
            model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        if len(proto) > _MAX_MODEL_BYTES:
            raise ValueError(
                f"A model may have {_MAX_MODEL_BYTES} bytes, not {len(proto)}"
            )
        model = PieceModel.parse(proto)
        self._encoder = Encoder(model)
        self._decoder = Decoder(model)
        self._library = sentencepiece.SentencePieceProcessor(model_proto=proto)
        self._check_every = check_every

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode ``text`` into ``ids`` without BOS/EOS; null or empty text gives an empty array."""
        return add_columns(
            docs,
            text_bytes(),
            "ids array<int>",
            lambda texts: [self._ids(texts)],
            _SLICE_BYTES,
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``ids`` into a ``decoded`` text column.

        A null array decodes to an empty string. An array containing a null or an out-of-vocabulary
        id decodes to null.
        """
        ids = coalesce(col("ids").cast("array<bigint>"), array())
        return add_columns(
            df, ids, "decoded string", lambda id_lists: [self._texts(id_lists)]
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Compute ``decode(encode(docs))`` in a single pass through the Python worker."""

        def encode_decode(texts: pa.Array) -> tuple:
            ids = self._ids(texts)
            return ids, self._texts(ids)

        return add_columns(
            docs,
            text_bytes(),
            "ids array<int>, decoded string",
            encode_decode,
            _SLICE_BYTES,
        )

    def _ids(self, raw_texts: pa.Array) -> pa.ListArray:
        texts = [
            raw_text.decode(errors="replace") for raw_text in raw_texts.to_pylist()
        ]
        ids = self._encoder(texts)
        for row in range(0, len(texts), self._check_every):
            if ids[row].values.to_numpy().tolist() != self._library.encode(texts[row]):
                raise RuntimeError("Encoding differs from the sentencepiece library's")
        return ids

    def _texts(self, ids: pa.ListArray) -> list[str | None]:
        texts = self._decoder(ids)
        for row in range(0, len(texts), self._check_every):
            if texts[row] is None:
                continue
            if texts[row] != self._library.decode(ids[row].values.to_numpy().tolist()):
                raise RuntimeError("Decoding differs from the sentencepiece library's")
        return texts
