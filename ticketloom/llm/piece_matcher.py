"""Match the user-defined pieces of a SentencePiece model, such as chat or markup tags, which are never split."""

import re
from collections.abc import Iterable, Iterator

import numpy as np

# This byte never occurs in valid UTF-8, so it can safely delimit concatenated texts.
SEPARATOR_BYTE = 0xFF


class PieceMatcher:
    """Matcher for a fixed set of byte strings that prefers the longest match at each position."""

    def __init__(self, pieces: Iterable[bytes]):
        longest_first = sorted(pieces, key=len, reverse=True)
        self._pattern = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if longest_first
            else None
        )

    def everywhere(self, data: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield the (start, stop) span of the match at each position, including overlapping matches."""
        position = 0
        while self._pattern and (match := self._pattern.search(data, position)):
            yield match.span()
            position = match.start() + 1

    def from_the_left(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the starts and stops of non-overlapping matches, scanning each text from left to right."""
        matches = (
            self._pattern.finditer(np.insert(data, offsets, SEPARATOR_BYTE))
            if self._pattern
            else ()
        )
        spans = np.array([match.span() for match in matches], np.int64).reshape(-1, 2).T
        return spans - np.searchsorted(offsets + np.arange(len(offsets)), spans[0])
