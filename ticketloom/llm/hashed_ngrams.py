"""Compute the CRC-32 of every word n-gram in a batch of texts without building the n-gram strings."""

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ticketloom.llm.buffers import flatten, lengths_to_segment_ids, concat_ranges
from ticketloom.llm.words import find_word_spans

_SPACE = ord(" ")
_UINT32_MASK = 0xFFFFFFFF
_LONG_WORD_BYTES = 32

# Byte lookup table that lowercases ASCII letters and maps non-alphanumeric ASCII to a space.
_NORMALISATION_TABLE = np.frombuffer(
    re.sub(rb"[^0-9a-z\x80-\xFF]", b" ", bytes(range(256)).lower()), np.uint8
)
_CRC_TABLE = np.array(
    [zlib.crc32(bytes([byte]), _UINT32_MASK) ^ _UINT32_MASK for byte in range(256)],
    np.uint32,
)


class TokenizedTexts:
    """Texts split into words: runs of ASCII letters, digits and non-ASCII characters. A null text has no words."""

    def __init__(self, texts: pa.Array):
        data, offsets = flatten(texts)
        data = _NORMALISATION_TABLE[data]
        starts, lengths, word_offsets = find_word_spans(data, offsets)
        self.counts = np.diff(word_offsets)

        # Sort by descending length so that the words with an n-th byte form a contiguous prefix.
        is_long = lengths > _LONG_WORD_BYTES
        short_lengths = np.where(is_long, 0, lengths).astype(np.uint8)
        self._order = np.argsort(~short_lengths, kind="stable")
        sorted_starts = starts[self._order]
        active_counts = len(short_lengths) - np.cumsum(np.bincount(short_lengths))
        self._columns = [
            data[sorted_starts[:num_words] + position]
            for position, num_words in enumerate(active_counts)
        ]
        self._long = {
            index: data[starts[index] : starts[index] + lengths[index]]
            for index in np.flatnonzero(is_long)
        }

    def ngram_checksums(self, max_n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n up to `max_n`, yield the text index and CRC-32 of every space-joined word n-gram."""
        text_indices = lengths_to_segment_ids(self.counts)
        positions = concat_ranges(0, self.counts)
        registers = np.full(len(positions), _UINT32_MASK, np.uint32)
        for num_preceding in range(max_n):
            registers = self._read_into(registers)
            is_complete = positions >= num_preceding
            yield text_indices[is_complete], ~registers[is_complete]
            registers = _update_crc(np.roll(registers, 1), _SPACE)

    def _read_into(self, registers: np.ndarray) -> np.ndarray:
        """Return each word's CRC register updated with that word's bytes."""
        sorted_registers = registers[self._order]
        updated = np.empty_like(registers)
        for column in self._columns:
            sorted_registers[: len(column)] = _update_crc(
                sorted_registers[: len(column)], column
            )
        updated[self._order] = sorted_registers
        for index, word_bytes in self._long.items():
            updated[index] = zlib.crc32(word_bytes, ~registers[index]) ^ _UINT32_MASK
        return updated


def _update_crc(registers: np.ndarray, data: np.ndarray | int) -> np.ndarray:
    return _CRC_TABLE[registers.astype(np.uint8) ^ data] ^ (registers >> 8)
