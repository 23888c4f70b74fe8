"""Parse a SentencePiece model file into its pieces, scores and normalisation settings."""

import struct
from collections.abc import Iterator
from enum import IntEnum
from pathlib import Path
from typing import NamedTuple

SPACE_MARK = "▁"


class PieceKind(IntEnum):
    """Piece types, with the enum values used in the model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


# Piece types that represent literal text.
TEXT_PIECE_KINDS = (PieceKind.NORMAL, PieceKind.USER_DEFINED)


class Piece(NamedTuple):
    """A vocabulary entry. Its id is its index in the vocabulary."""

    text: str
    score: float
    kind: PieceKind


class PieceModel(NamedTuple):
    """A parsed model. Scores are merge priorities if `merges` is true (BPE), and log probabilities otherwise."""

    pieces: list[Piece]
    merges: bool
    character_map: bytes
    adds_leading_space: bool
    collapses_spaces: bool
    unknown_text: str


# Protobuf field numbers for the model, piece, trainer spec and normaliser spec messages.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM, _SPACE_AS_SUFFIX, _UNKNOWN_TEXT = 3, 24, 44
_CHARACTER_MAP, _LEADING_SPACE, _COLLAPSE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_UNIGRAM, _BPE = 1, 2


def read_piece_model(path: str) -> PieceModel:
    """Read a `.model` file. Raise ValueError for unsupported features, which would otherwise encode incorrectly."""
    model_fields = list(_fields(Path(path).read_bytes()))
    trainer, normaliser = (
        dict(
            _fields(
                b"".join(
                    value for number, value in model_fields if number == spec_field
                )
            )
        )
        for spec_field in (_TRAINER, _NORMALISER)
    )
    entries = (
        dict(_fields(value)) for number, value in model_fields if number == _PIECES
    )
    pieces = [
        Piece(
            entry[_TEXT].decode(),
            *struct.unpack("<f", entry.get(_SCORE, bytes(4))),
            PieceKind(entry.get(_KIND, 1)),
        )
        for entry in entries
    ]
    algorithm = trainer.get(_ALGORITHM, _UNIGRAM)
    unsupported = {
        "is neither BPE nor unigram": algorithm not in (_UNIGRAM, _BPE),
        "marks spaces in another way": trainer.get(_SPACE_AS_SUFFIX)
        or not normaliser.get(_ESCAPE_SPACES, True),
        "has unused pieces": any(piece.kind == PieceKind.UNUSED for piece in pieces),
        "has a piece with an unmarked space": any(
            " " in piece.text for piece in pieces if piece.kind in TEXT_PIECE_KINDS
        ),
    }
    if any(unsupported.values()):
        raise ValueError(
            f"{path} cannot be compiled: it {' and '.join(filter(unsupported.get, unsupported))}."
        )
    return PieceModel(
        pieces,
        merges=algorithm == _BPE,
        character_map=normaliser.get(_CHARACTER_MAP, b""),
        adds_leading_space=bool(normaliser.get(_LEADING_SPACE, True)),
        collapses_spaces=bool(normaliser.get(_COLLAPSE_SPACES, True)),
        unknown_text=trainer.get(_UNKNOWN_TEXT, " ⁇ ".encode()).decode(),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message: varints as ints, everything else as bytes."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]
