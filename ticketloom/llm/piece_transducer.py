"""A SentencePiece model as a weighted finite-state transducer from bytes to piece ids.

The transducer is a cascade of three stages. The *normaliser* rewrites the text. The *lexicon* is a trie that emits a
piece and returns to its root, with a high-cost fallback arc for every byte. The *pair filter* weights each piece
given the previous one. Composing them with a text gives an acyclic lattice, and the encoding is its shortest path in
the tropical semiring, where weights are summed along a path and the minimum total is chosen.

In a unigram model, a piece's weight is its negative log probability. BPE scores cannot be used as weights. However,
a sequence is a valid BPE encoding if and only if every adjacent pair, encoded on its own, yields the same two pieces
(Berglund, Martens and van der Merwe 2024). The filter therefore gives all other pairs infinite weight, leaving only
the BPE path.

In a unigram model, a user-defined piece is an arc with very low weight. Under BPE it is excluded from merging: the
lattice is split at its boundaries, and it is the only arc in that segment.
"""

import math
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticketloom.llm.buffers import (
    flatten,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_binary_array,
)
from ticketloom.llm.piece_matcher import SEPARATOR_BYTE, PieceMatcher
from ticketloom.llm.piece_model import (
    SPACE_MARK,
    TEXT_PIECE_KINDS,
    PieceKind,
    Piece,
    PieceModel,
)
from ticketloom.llm.piece_normaliser import Normaliser

# Score bonus for each byte after the first in a user-defined piece of a unigram model.
_BONUS_PER_BYTE = 0.1
_MIN_VECTORIZED_BATCH = 24
_CACHE_SLOTS = 1_048_573


class PieceTransducer:
    """Encode and decode Arrow arrays. Each task builds its lookup tables lazily to keep the serialised size small."""

    def __init__(self, model: PieceModel):
        self._adds_leading_space = model.adds_leading_space
        self._merges = model.merges
        self._normalise = Normaliser(model)
        piece_bytes = [
            _piece_to_bytes(piece, model.unknown_text) for piece in model.pieces
        ]
        kinds = np.array([piece.kind for piece in model.pieces])
        self._spellings = pa.array(piece_bytes, pa.binary())
        self._scores = np.array([piece.score for piece in model.pieces])
        self._is_normal = kinds == PieceKind.NORMAL
        self._unknown = int(np.argmax(kinds == PieceKind.UNKNOWN))
        is_text = np.isin(kinds, TEXT_PIECE_KINDS)
        user_defined_ids = np.flatnonzero(kinds == PieceKind.USER_DEFINED)
        self._lengths = np.where(
            is_text, [len(piece) for piece in piece_bytes], 1
        ).astype(np.int32)

        weights = np.zeros(len(kinds)) if model.merges else -self._scores
        self._fallback_weight = weights[self._is_normal].max(initial=0) + 10
        self._weights = np.where(self._is_normal, weights, self._fallback_weight)
        self._weights[user_defined_ids] = -_BONUS_PER_BYTE * (
            self._lengths[user_defined_ids] - 1
        )
        self._fallback = np.full(256, self._unknown, np.int32)
        for piece_id in np.flatnonzero(kinds == PieceKind.BYTE):
            self._fallback[piece_bytes[piece_id][0]] = piece_id

        self._unmerged = (
            user_defined_ids if model.merges else user_defined_ids[:0]
        ).astype(np.int32)
        self._unmerged_matcher = PieceMatcher(
            piece_bytes[piece_id] for piece_id in self._unmerged
        )
        lexicon_ids = np.setdiff1d(np.flatnonzero(is_text), self._unmerged)
        self._compile_lexicon(
            {piece_bytes[piece_id]: piece_id for piece_id in lexicon_ids}
        )

    def _compile_lexicon(self, vocab: dict[bytes, int]) -> None:
        prefixes = {
            piece[:length] for piece in vocab for length in range(len(piece) + 1)
        }
        states = {
            prefix: state
            for state, prefix in enumerate(
                sorted(prefixes, key=lambda text: (len(text), text))
            )
        }
        self._emits = np.array([vocab.get(prefix, -1) for prefix in states], np.int32)
        self._arcs = np.array(
            [(states[prefix[:-1]], prefix[-1]) for prefix in states if prefix], np.int32
        )
        self._is_inner_pair = np.zeros(2**16, bool)
        self._is_inner_pair[
            [
                int.from_bytes(prefix[-2:], "little")
                for prefix in states
                if len(prefix) > 1
            ]
        ] = True
        self._shorter = np.full(len(self._lengths), -1, np.int32)
        for piece, piece_id in vocab.items():
            self._shorter[piece_id] = next(
                (vocab[piece[i:]] for i in range(1, len(piece)) if piece[i:] in vocab),
                -1,
            )

    @cached_property
    def _transitions(self) -> tuple[np.ndarray, np.ndarray]:
        """The 1-based child index per state and byte (0 if none), and the state preceding each state's first child."""
        sources, labels = self._arcs.T
        first_arc = np.searchsorted(sources, np.arange(len(self._emits)))
        child_table = np.zeros((len(self._emits), 256), np.uint8)
        child_table[sources, labels] = np.arange(len(sources)) - first_arc[sources] + 1
        return child_table.ravel(), first_arc

    @cached_property
    def _filter(self) -> "_PairFilter":
        return _PairFilter(
            pc.if_else(self._is_normal, self._spellings, b"").to_pylist(),
            self._scores.tolist(),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of piece ids, preserving nulls.

        All paths converge between two bytes that are never adjacent within a piece. The lattice is split at these
        positions, and each distinct segment is solved once. In a model without byte pieces, consecutive fallback
        arcs collapse into a single unknown token.
        """
        data, offsets = flatten(self._normalise(texts))
        boundaries = self._cuts(data, offsets)
        segments = to_binary_array(data, boundaries).dictionary_encode()
        single_arcs = to_list_array(self._unmerged, np.arange(len(self._unmerged) + 1))
        forced_paths = single_arcs.take(
            pc.index_in(segments.dictionary, self._spellings.take(self._unmerged))
        )
        paths = pc.coalesce(
            forced_paths, self._shortest_paths(*flatten(segments.dictionary))
        ).take(segments.indices)
        ids = paths.flatten().to_numpy()
        offsets = paths.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        unknown_positions = np.flatnonzero(ids == self._unknown)
        repeats = np.setdiff1d(
            unknown_positions[1:][np.diff(unknown_positions) == 1], offsets
        )
        return to_list_array(
            np.delete(ids, repeats),
            offsets - np.searchsorted(repeats, offsets),
            texts.is_null(),
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode lists of piece ids to bytes. Null or out-of-range ids decode as the unknown piece."""
        flat_ids = ids.flatten().fill_null(self._unknown).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._lengths)), flat_ids, self._unknown
        )
        data, offsets = flatten(self._spellings.take(flat_ids))
        texts = to_binary_array(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )
        if self._adds_leading_space:
            texts = pc.if_else(
                pc.starts_with(texts, " "),
                pc.binary_replace_slice(texts, 0, 1, b""),
                texts,
            )
        return pc.if_else(ids.is_valid(), texts, None)

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the segment boundaries, which are positions that every lattice path passes through."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._is_inner_pair[
            data[1:].astype(np.uint16) << 8 | data[:-1]
        ]
        starts, stops = self._unmerged_matcher.from_the_left(data, offsets)
        is_boundary[concat_ranges(starts, stops - starts)] = False
        is_boundary[np.concatenate([offsets, starts, stops])] = True
        return np.flatnonzero(is_boundary)

    def _compose(self, data: np.ndarray) -> np.ndarray:
        """Traverse the lexicon from each byte and return the longest piece ending at each. `_shorter` links the rest."""
        child_table, first_arc = self._transitions
        longest = np.full(len(data), -1, np.int32)
        positions = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        while len(positions):
            children = child_table[states << 8 | data[positions]]
            active = np.flatnonzero(children)
            positions = positions[active]
            states = first_arc[states[active]] + children[active]
            pieces = self._emits[states]
            longest[positions] = np.where(pieces >= 0, pieces, longest[positions])
            positions += 1
        return longest

    def _shortest_paths(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return the best piece ids per segment. Each lattice starts at a separator and has a node after each byte."""
        sizes = np.diff(offsets)
        separator_positions = offsets + np.arange(len(offsets))
        data = np.insert(data, offsets, SEPARATOR_BYTE)
        longest = self._compose(data)
        best_piece = self._fallback[data]
        distance = np.zeros(len(data))

        by_size = np.argsort(-sizes)
        starts = separator_positions[by_size]
        ends = separator_positions[by_size + 1]
        step, n_active = 1, len(sizes)
        while n_active >= _MIN_VECTORIZED_BATCH:
            self._relax_together(
                starts[:n_active] + step, longest, best_piece, distance
            )
            step += 1
            n_active = np.count_nonzero(starts[:n_active] + step < ends[:n_active])
        for start, end in zip(starts[:n_active], ends):
            segment = slice(start, end)
            best_piece[segment] = self._relax_alone(
                step,
                *(
                    values[segment].tolist()
                    for values in (longest, best_piece, distance)
                ),
            )

        on_path = np.zeros(len(data), bool)
        nodes = ends - 1
        while len(nodes):
            on_path[nodes] = True
            nodes = nodes - self._lengths[best_piece[nodes]]
            starts, nodes = starts[nodes > starts], nodes[nodes > starts]
        return to_list_array(
            best_piece[on_path], lengths_to_offsets(on_path)[separator_positions]
        )

    def _relax_together(
        self,
        nodes: np.ndarray,
        longest: np.ndarray,
        best_piece: np.ndarray,
        distance: np.ndarray,
    ) -> None:
        """Relax the arcs into one node per segment, vectorised. The pair filter allows at most one incoming piece."""
        distance[nodes] = distance[nodes - 1] + self._fallback_weight
        pieces = longest[nodes]
        while len(pending_arcs := np.flatnonzero(pieces >= 0)):
            nodes = nodes[pending_arcs]
            pieces = pieces[pending_arcs]
            sources = nodes - self._lengths[pieces]
            new_distance = distance[sources] + self._weights[pieces]
            is_better = new_distance < distance[nodes]
            if self._merges:
                is_better &= self._filter.allows_all(best_piece[sources], pieces)
            improved = np.flatnonzero(is_better)
            distance[nodes[improved]], best_piece[nodes[improved]] = (
                new_distance[improved],
                pieces[improved],
            )
            pieces = self._shorter[pieces]
            if self._merges:
                pieces[improved] = -1

    def _relax_alone(
        self,
        first_node: int,
        longest: list[int],
        best_piece: list[int],
        distance: list[float],
    ) -> list[int]:
        """Relax the remaining nodes of one long segment in a scalar loop, where vectorisation would not help."""
        for node in range(first_node, len(best_piece)):
            distance[node], piece = (
                distance[node - 1] + self._fallback_weight,
                longest[node],
            )
            while piece >= 0:
                source = node - self._lengths.item(piece)
                new_distance = distance[source] + self._weights.item(piece)
                if new_distance < distance[node] and (
                    not self._merges or self._filter.allows(best_piece[source], piece)
                ):
                    distance[node], best_piece[node] = new_distance, piece
                piece = self._shorter.item(piece)
        return best_piece


class _PairFilter:
    """Check which pieces may be adjacent under BPE. Results are computed lazily and stored in a fixed-size cache."""

    def __init__(self, piece_bytes: list[bytes], scores: list[float]):
        self._texts = [piece.decode() for piece in piece_bytes]
        self._priority = {
            text: score for text, score in zip(self._texts, scores) if text
        }
        self._histories: dict[int, list[tuple[str, str, float]] | None] = {}
        self._memo = np.full(_CACHE_SLOTS, -1, np.int64)

    def allows_all(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) * len(self._texts) + right
        cached = self._memo[pairs % _CACHE_SLOTS]
        if len(misses := np.flatnonzero(cached >> 1 != pairs)):
            unique_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            results = [
                self.allows(*divmod(pair, len(self._texts)))
                for pair in unique_pairs.tolist()
            ]
            cached[misses] = np.array(results)[inverse]
        return (cached & 1).astype(bool)

    def allows(self, left: int, right: int) -> bool:
        pair = left * len(self._texts) + right
        cached = self._memo.item(pair % _CACHE_SLOTS)
        if cached >> 1 != pair:
            self._memo[pair % _CACHE_SLOTS] = cached = pair << 1 | self._stay_apart(
                left, right
            )
        return bool(cached & 1)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Replay both pieces' merges by priority, leftmost first, and check that no merge crosses their boundary."""
        left_history = self._history(left)
        right_history = self._history(right)
        if left_history is None or right_history is None:
            return right_history is not None
        left_step = right_step = 0
        while True:
            (_, tail, left_priority), (head, _, right_priority) = (
                left_history[left_step],
                right_history[right_step],
            )
            boundary_priority = self._priority.get(tail + head, -math.inf)
            if (
                boundary_priority > left_priority
                and boundary_priority >= right_priority
            ):
                return False
            if left_priority == right_priority == -math.inf:
                return True
            left_step = left_step + (left_priority >= right_priority)
            right_step = right_step + (left_priority < right_priority)

    def _history(self, piece_id: int) -> list[tuple[str, str, float]] | None:
        """Return (first part, last part, next merge priority) for each step of merging a piece's characters.

        Return None for a piece that merging cannot produce, such as a fallback byte.
        """
        if piece_id not in self._histories:
            parts, steps = list(self._texts[piece_id]), []
            while parts:
                priorities = [
                    self._priority.get(a + b, -math.inf)
                    for a, b in zip(parts, parts[1:])
                ]
                steps.append(
                    (
                        parts[0],
                        parts[-1],
                        max_priority := max(priorities, default=-math.inf),
                    )
                )
                if max_priority == -math.inf:
                    break
                index = priorities.index(max_priority)
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
            self._histories[piece_id] = steps if len(parts) == 1 else None
        return self._histories[piece_id]


def _piece_to_bytes(piece: Piece, unknown_text: str) -> bytes:
    if piece.kind == PieceKind.BYTE:
        return bytes([int(piece.text[1:-1], 16)])
    if piece.kind in TEXT_PIECE_KINDS:
        return piece.text.replace(SPACE_MARK, " ").encode()
    return unknown_text.encode() if piece.kind == PieceKind.UNKNOWN else b""
