"""Load pieces, scores, piece types and normalisation settings from a SentencePiece model file."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"

# Field numbers and enum values from SentencePiece's published protobuf schema.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_KIND = 3
_MODEL_KIND = 3
_SPACE_IS_SUFFIX = 24
_ADDS_PREFIX = 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5


class Vocabulary:
    """A unigram or BPE vocabulary. Rejects models with user-defined or unused pieces, or whitespace as a suffix."""

    def __init__(self, model_file: str):
        self._processor = processor = SentencePieceProcessor(model_file=model_file)
        fields = list(_fields(processor.serialized_model_proto()))
        trainer, normaliser = (
            dict(_fields(dict(fields).get(spec, b"")))
            for spec in (_TRAINER, _NORMALISER)
        )
        types = [
            dict(_fields(piece)).get(_PIECE_KIND, _NORMAL)
            for field_num, piece in fields
            if field_num == _PIECES
        ]
        model_type = trainer.get(_MODEL_KIND, _UNIGRAM)
        if (
            model_type not in (_UNIGRAM, _BPE)
            or trainer.get(_SPACE_IS_SUFFIX)
            or {_USER_DEFINED, _UNUSED} & {*types}
        ):
            raise ValueError(f"{model_file} is not a plain unigram or BPE model")

        ids = list(range(len(types)))
        self.is_bpe = model_type == _BPE
        self.adds_prefix = bool(normaliser.get(_ADDS_PREFIX, True))
        self.unknown_id = processor.unk_id()
        self.scores = np.array(processor.get_score(ids), np.float64)
        self.pieces = {
            piece: i
            for i, piece in enumerate(processor.id_to_piece(ids))
            if types[i] == _NORMAL
        }
        self._byte_ids = {
            int(processor.id_to_piece(i)[1:-1], 16): i
            for i in ids
            if processor.is_byte(i)
        }

    def normalise(self, text: str) -> str:
        return self._processor.normalize(text)

    def spell(self, character: str) -> list[int]:
        """Encode an out-of-vocabulary character using UTF-8 byte fallback if available, or as the unknown id."""
        return (
            [self._byte_ids[byte] for byte in character.encode()]
            if self._byte_ids
            else [self.unknown_id]
        )

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id. Control symbols map to empty bytes."""
        id_to_bytes = {i: piece.encode() for piece, i in self.pieces.items()}
        id_to_bytes |= {i: bytes([byte]) for byte, i in self._byte_ids.items()} | {
            self.unknown_id: " ⁇ ".encode()
        }
        return [id_to_bytes.get(i, b"") for i in range(len(self.scores))]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each top-level field in a protobuf message."""
    data = iter(message)

    def read_varint(first_byte: int) -> int:
        return (
            first_byte
            if first_byte < 128
            else first_byte - 128 + (read_varint(next(data)) << 7)
        )

    for first_byte in data:
        field_num, wire_type = divmod(read_varint(first_byte), 8)
        if wire_type == 0:
            yield field_num, read_varint(next(data))
        else:
            length = {1: 8, 5: 4}.get(wire_type) or read_varint(next(data))
            yield field_num, bytes(next(data) for _ in range(length))
