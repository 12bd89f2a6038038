"""Encode an Arrow slice of texts to piece ids, and decode ids back to text."""

from __future__ import annotations

import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa

from trendlens.llm.hashing import offsets_from_sizes
from trendlens.llm.piece_agenda import ABSORBED, MergeTable
from trendlens.llm.piece_model import BYTE, CONTROL, NORMAL, SPACE_MARKER, PieceModel

# The smallest code points that need two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


class Encoder:
    """Splits texts at boundaries no piece can span, then runs BPE once per distinct segment."""

    def __init__(self, model: PieceModel):
        ids = model.ids_of(NORMAL)
        byte_ids = model.ids_of(BYTE)
        self._prefix = " " if model.dummy_prefix else ""
        self._merges = MergeTable(model)
        self._bytes = np.array(
            [byte_ids[f"<0x{byte:02X}>"] for byte in range(256)], np.int32
        )

        char_ids = {
            ord(piece): piece_id for piece, piece_id in ids.items() if len(piece) == 1
        }
        char_ids[ord(" ")] = ids[SPACE_MARKER]
        self._characters = np.full(sys.maxunicode + 1, -1, np.int32)
        self._characters[list(char_ids)] = list(char_ids.values())

        bigrams = [
            (ids[left], ids[right]) for piece in ids for left, right in pairwise(piece)
        ]
        mergeable_ids, pairs = np.unique(
            np.array(bigrams, int).reshape(-1, 2), return_inverse=True
        )
        self._classes = np.full(len(model.pieces), len(mergeable_ids), np.int32)
        self._classes[mergeable_ids] = np.arange(len(mergeable_ids))
        self._apart = np.ones((len(mergeable_ids) + 1, len(mergeable_ids) + 1), bool)
        self._apart[pairs[:, 0], pairs[:, 1]] = False

    def __call__(self, texts: list[str]) -> pa.ListArray:
        symbols, text_bounds = self._symbols(
            [text and self._prefix + text for text in texts]
        )
        classes = self._classes[symbols]
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = self._apart.ravel()[
            classes[:-1] * len(self._apart) + classes[1:]
        ]
        is_boundary[text_bounds] = True
        bounds = np.flatnonzero(is_boundary)
        pieces = self._merge_segments(symbols, bounds)
        offsets = pieces.offsets.take(np.searchsorted(bounds, text_bounds))
        return pa.ListArray.from_arrays(offsets, pieces.values)

    def _symbols(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Map texts to single-character piece ids, with byte fallback for unknown characters."""
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        symbols = self._characters[code_points]
        bounds = offsets_from_sizes([len(text) for text in texts])
        is_unknown = symbols < 0
        if is_unknown.any():
            widths = np.ones(len(code_points), np.int8)
            widths[is_unknown] += np.searchsorted(
                _UTF8_LENGTH_THRESHOLDS, code_points[is_unknown], side="right"
            )
            fallback_bytes = (
                code_points[is_unknown].tobytes().decode("utf-32-le").encode()
            )
            symbols = np.repeat(symbols, widths)
            bounds = offsets_from_sizes(widths)[bounds]
            symbols[symbols < 0] = self._bytes[np.frombuffer(fallback_bytes, np.uint8)]
        return symbols, bounds

    def _merge_segments(self, symbols: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
        buffers = [None, pa.py_buffer(bounds * symbols.itemsize), pa.py_buffer(symbols)]
        segments = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
        dict_encoded = segments.dictionary_encode()
        data, offsets = _get_data_and_offsets(dict_encoded.dictionary)
        bounds = offsets // symbols.itemsize
        merged = self._merges.apply(np.frombuffer(data, symbols.dtype), bounds)
        keep_mask = merged != ABSORBED
        distinct = pa.ListArray.from_arrays(
            offsets_from_sizes(keep_mask)[bounds], merged[keep_mask]
        )
        return distinct.take(dict_encoded.indices)


class Decoder:
    """Concatenates the pieces' surface forms, replacing each invalid UTF-8 byte with U+FFFD."""

    def __init__(self, model: PieceModel):
        surfaces = [model.surface(piece_id) for piece_id in range(len(model.pieces))]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._is_control = np.array(model.kinds) == CONTROL
        self._has_prefix = [
            model.dummy_prefix and p.startswith(SPACE_MARKER) for p in model.pieces
        ]

    def __call__(self, rows: pa.ListArray) -> list[str | None]:
        ids = rows.flatten().fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(self._surfaces))
        data, offsets = _get_data_and_offsets(
            self._surfaces.take(np.where(in_vocab, ids, 0))
        )
        return [
            (
                self._text(ids[start:end], data, offsets[start : end + 1])
                if in_vocab[start:end].all()
                else None
            )
            for start, end in pairwise(
                offsets_from_sizes(rows.value_lengths().to_numpy())
            )
        ]

    def _text(self, ids: np.ndarray, data: memoryview, offsets: np.ndarray) -> str:
        is_control = self._is_control[ids]
        # Split at control pieces, since a multi-byte character cannot span one.
        bounds = [offsets[0], *offsets[:-1][is_control], offsets[-1]]
        text = "".join(_characters(data[start:end]) for start, end in pairwise(bounds))
        return text[1:] if text and self._has_prefix[ids[is_control.argmin()]] else text


def _characters(data: memoryview) -> str:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return str(data, "utf-8", "surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def _get_data_and_offsets(values: pa.LargeBinaryArray) -> tuple[memoryview, np.ndarray]:
    """Return the data buffer and value offsets of a newly built (unsliced) array."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(values) + 1)
    return memoryview(data or b"")[: offsets[-1]], offsets
