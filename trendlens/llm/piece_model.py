"""Parser for SentencePiece BPE model files."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE = 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

SPACE_MARKER = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary: pieces, scores and kinds, each indexed by piece id."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    dummy_prefix: bool
    unknown_surface: bytes

    @classmethod
    def parse(cls, model_proto: bytes) -> PieceModel:
        """Parse a serialized model, raising ``ValueError`` if the encoder does not support it."""
        fields = list(_iter_protobuf_fields(model_proto))
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        trainer, normalizer, denormalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        model = cls(
            pieces=[entry[_TEXT].decode() for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ],
            kinds=[entry.get(_KIND, NORMAL) for entry in entries],
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
        )
        normal_ids = model.ids_of(NORMAL)
        requirements = {
            "be of the BPE type": trainer.get(_MODEL_TYPE) == _BPE,
            "fall back to bytes": trainer.get(_BYTE_FALLBACK),
            "have no character map": not normalizer.get(_CHARACTER_MAP)
            and not denormalizer.get(_CHARACTER_MAP),
            "keep repeated spaces": not normalizer.get(_SQUEEZE_SPACES, True),
            "mark spaces before words": normalizer.get(_ESCAPE_SPACES, True)
            and not trainer.get(_SPACE_AS_SUFFIX),
            "have no custom pieces": set(model.kinds)
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
            "list the characters of its pieces": set("".join(normal_ids))
            <= normal_ids.keys(),
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"The model must {' and '.join(unmet)}")
        return model

    def ids_of(self, kind: int) -> dict[str, int]:
        """Return a piece-to-id mapping for pieces of the given kind."""
        return {
            piece: i for i, piece in enumerate(self.pieces) if self.kinds[i] == kind
        }

    def surface(self, piece_id: int) -> bytes:
        """Return a piece's surface form: the bytes it decodes to."""
        piece = self.pieces[piece_id]
        kind = self.kinds[piece_id]
        if kind == NORMAL:
            return piece.replace(SPACE_MARKER, " ").encode()
        if kind == BYTE:
            return bytes([int(piece.strip("<>"), 16)])
        return self.unknown_surface if kind == UNKNOWN else b""


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value |= (message[pos] & 0x7F) << shift
        pos, shift = pos + 1, shift + 7
    return value | message[pos] << shift, pos + 1
