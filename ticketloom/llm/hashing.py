"""Vectorised 64-bit fingerprints of byte spans and sliding windows."""

import numpy as np

from ticketloom.llm.buffers import lengths_to_offsets, concat_ranges

LANE_BYTES = 8

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function that maps similar inputs to uncorrelated outputs."""
    values = values * _MULTIPLIERS[0]
    values ^= values >> np.uint64(32)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(29)
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(LANE_BYTES, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a fingerprint for each byte span. Spans must be non-empty."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lane_counts = (lengths + LANE_BYTES - 1) // LANE_BYTES
    lane_offsets = concat_ranges(0, lane_counts) * LANE_BYTES
    remaining_bytes = (np.repeat(lengths, lane_counts) - lane_offsets).astype(np.uint64)
    excess_bits = np.uint64(64) - np.uint64(8) * np.minimum(
        remaining_bytes, np.uint64(LANE_BYTES)
    )
    lanes = (
        sliding_uint64(data)[np.repeat(starts, lane_counts) + lane_offsets]
        << excess_bits
        >> excess_bits
    )
    return np.add.reduceat(
        mix64(mix64(lanes) + remaining_bytes * _INCREMENT),
        lengths_to_offsets(lane_counts)[:-1],
    )


def hash_windows(
    hashes: np.ndarray, width: int, symbols_per_hash: int = 1
) -> np.ndarray:
    """Fingerprint every window of `width` symbols, given `hashes` that each cover `symbols_per_hash` symbols."""
    while symbols_per_hash < width:
        step = min(symbols_per_hash, width - symbols_per_hash)
        hashes = mix64(hashes[:-step] + _INCREMENT) + hashes[step:]
        symbols_per_hash += step
    return mix64(hashes)
