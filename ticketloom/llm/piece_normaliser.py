"""SentencePiece text normalisation: a deterministic transducer that rewrites characters and spaces."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticketloom.llm.buffers import flatten, to_binary_array
from ticketloom.llm.piece_matcher import SEPARATOR_BYTE, PieceMatcher
from ticketloom.llm.piece_model import SPACE_MARK, PieceKind, PieceModel

_VALUE_FLAG = 1 << 31
_UNCHANGED = -1


class Normaliser:
    """Normalise texts to the bytes that pieces are matched against, using a plain space for the space mark.

    The model's character map is a double-array trie (Aoe 1989) of 32-bit units, followed by the replacements that
    its leaves point to. Replacement uses leftmost-longest matching, except that a user-defined piece starting at
    the same position takes precedence and is left unchanged.
    """

    def __init__(self, model: PieceModel):
        self._adds_leading_space = model.adds_leading_space
        self._collapses_spaces = model.collapses_spaces
        trie_end = 4 + int.from_bytes(model.character_map[:4], "little")
        self._units = np.frombuffer(model.character_map[4:trie_end], "<u4")
        self._replacements = model.character_map[trie_end:]
        self._protected = PieceMatcher(
            piece.text.encode()
            for piece in model.pieces
            if piece.kind == PieceKind.USER_DEFINED
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        raw_texts = texts.cast(pa.binary())
        texts = (
            self._map_characters(*flatten(raw_texts)) if len(self._units) else raw_texts
        )
        if self._collapses_spaces:
            texts = pc.replace_substring_regex(texts, "^ +|( ) +", r"\1")
        if self._adds_leading_space:
            texts = pc.if_else(
                pc.equal(raw_texts, b""),
                raw_texts,
                pc.binary_replace_slice(texts, 0, 0, b" "),
            )
        texts = pc.replace_substring_regex(texts, SPACE_MARK, " ")
        return (
            pc.replace_substring_regex(texts, " +$", "")
            if self._collapses_spaces
            else texts
        )

    def _longest_matches(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each position, the end of its longest match (0 if none) and the offset of its replacement."""
        stops, targets = np.zeros((2, len(data)), np.int64)
        starts = np.arange(len(data))
        states = np.full(len(data), _child_offset(self._units[0]))
        depth = 0
        while len(starts):
            labels = data[starts + depth]
            units = self._units[states ^ labels]
            depth = depth + 1
            active = np.flatnonzero(units & (_VALUE_FLAG | 0xFF) == labels)
            starts, units, states = (
                starts[active],
                units[active],
                (states ^ labels)[active] ^ _child_offset(units[active]),
            )
            is_final = (units & 0x100) > 0
            stops[starts[is_final]] = starts[is_final] + depth
            targets[starts[is_final]] = self._units[states[is_final]] % _VALUE_FLAG
            starts, states = (
                starts[starts + depth < len(data)],
                states[starts + depth < len(data)],
            )
        return stops, targets

    def _map_characters(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        delimited = np.insert(data, offsets, SEPARATOR_BYTE)
        stops, targets = self._longest_matches(delimited)
        for start, stop in self._protected.everywhere(delimited):
            stops[start], targets[start] = stop, _UNCHANGED
        starts = np.flatnonzero(stops)
        parts = []
        cursor = 0
        for start, stop, target in zip(
            starts.tolist(), stops[starts].tolist(), targets[starts].tolist()
        ):
            if start >= cursor:
                parts += [
                    delimited[cursor:start],
                    (
                        delimited[start:stop]
                        if target == _UNCHANGED
                        else self._replacement(target)
                    ),
                ]
                cursor = stop
        mapped = np.frombuffer(b"".join([*parts, delimited[cursor:]]), np.uint8)
        return to_binary_array(
            mapped[mapped != SEPARATOR_BYTE],
            np.flatnonzero(mapped == SEPARATOR_BYTE) - np.arange(len(offsets)),
        )

    def _replacement(self, offset: int) -> bytes:
        return self._replacements[offset : self._replacements.index(0, offset)]


def _child_offset(units: np.ndarray) -> np.ndarray:
    """Decode the offset from each trie unit to its children. If bit 9 is set, the offset is scaled by 256."""
    return units >> 10 << ((units & 0x200) >> 6)
