"""External-memory suffix sorting for a collection of strings, built column by column with sequential I/O.

The strings are left-aligned, and each iteration inserts one column of symbols, from last to first. One pass over
the partial Burrows-Wheeler transform (BWT) computes each new suffix's insertion index and its longest common prefix
(LCP) with both neighbours; a second pass merges the new suffixes into the next file. Only one block of the file and
a few integers per string are held in memory (Bauer, Cox and Rosone 2013; Cox, Garofalo, Rosone and Sciortino 2016).
"""

import uuid
from collections.abc import Iterable, Iterator

import numpy as np

from ticketloom.llm.buffers import lengths_to_offsets
from ticketloom.llm.scratch import resolve_file_system

BLOCK_ROWS = 2**16

# One row per suffix: its BWT symbol (the preceding byte plus one, or 0 if there is none), its LCP length with the
# previous suffix, and its byte offset in the concatenated strings.
ROW_DTYPE = np.dtype([("symbol", "<u2"), ("shared", "<i2"), ("position", "<u4")])

_ALPHABET_SIZE = 257
_UNBOUNDED_LCP = np.iinfo(np.int16).max - 1


def iter_sorted_suffixes(
    data: np.ndarray, offsets: np.ndarray, work_dir: str, block_rows: int = BLOCK_ROWS
) -> Iterator[np.ndarray]:
    """Yield all suffixes in sorted order as blocks of `ROW_DTYPE` rows. Ties are broken by string index.

    LCPs do not extend past the end of a string. Temporary files are created in `work_dir` and deleted afterwards.
    """
    lengths = np.diff(offsets)
    if lengths.max(initial=0) >= _UNBOUNDED_LCP:
        raise ValueError(f"Strings must be shorter than {_UNBOUNDED_LCP} bytes.")
    prev_symbols = np.append(0, data.astype(np.uint16) + 1).astype(np.uint16)

    def iter_patched_blocks(new_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield blocks with the BWT symbol set on the empty suffixes of the strings in `new_ids`.

        Empty suffixes occupy the first rows. Each gets its symbol when the scan reaches its string's last column.
        """
        for block_start, block in row_file.blocks():
            ids_in_block = new_ids[
                (new_ids >= block_start) & (new_ids < block_start + len(block))
            ]
            block["symbol"][ids_in_block - block_start] = prev_symbols[
                offsets[ids_in_block + 1]
            ]
            yield block_start, block

    with _RowFile(work_dir, block_rows) as row_file:
        row_file.replace(
            [np.rec.fromarrays([0 * lengths, 0 * lengths, offsets[1:]], ROW_DTYPE)]
        )
        string_ids = indices = np.empty(0, np.int64)
        for column in reversed(range(lengths.max(initial=0))):
            new_ids = np.flatnonzero(lengths == column + 1)
            indices, lcp_prev, lcp_next = _extend_suffixes(
                iter_patched_blocks(new_ids), np.append(new_ids, indices), len(lengths)
            )
            order = np.argsort(indices)
            string_ids, indices = np.append(new_ids, string_ids)[order], indices[order]
            positions = offsets[string_ids] + column
            new_rows = np.rec.fromarrays(
                [prev_symbols[positions] * (column > 0), lcp_prev[order], positions],
                ROW_DTYPE,
            )
            row_file.replace(
                _merge_rows(
                    iter_patched_blocks(new_ids), new_rows, indices, lcp_next[order]
                )
            )
        yield from (block for _, block in row_file.blocks())


def _extend_suffixes(
    blocks: Iterable[tuple[int, np.ndarray]],
    indices: np.ndarray,
    num_empty_suffixes: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prepend the BWT symbol to each suffix at `indices`, returning the new indices and the LCPs with both neighbours.

    The LCP of two suffixes that become adjacent is one more than the minimum LCP between their old indices.
    """
    bwt_symbols, ranks, lcp_prev, lcp_next = np.zeros((4, len(indices)), np.int64)
    total_counts = np.zeros(_ALPHABET_SIZE, np.int64)
    min_lcp_since_last = np.full(_ALPHABET_SIZE, -1)
    pending_ids = np.full(_ALPHABET_SIZE, -1)
    for block_start, block in blocks:
        symbols, lcp = block["symbol"].copy(), np.append(
            block["shared"], np.int16(_UNBOUNDED_LCP)
        )
        order = np.argsort(symbols, kind="stable")
        bounds = np.searchsorted(
            symbols, np.arange(_ALPHABET_SIZE + 1, dtype=symbols.dtype), sorter=order
        )
        distinct_symbols = np.flatnonzero(counts := np.diff(bounds))

        def compute_extended_lcp(
            slots: np.ndarray, slot_symbols: np.ndarray
        ) -> np.ndarray:
            is_first = slots == bounds[slot_symbols]
            min_lcp = _range_minimum(
                lcp, np.where(is_first, 0, order[slots - 1] + 1), order[slots] + 1
            )
            return (
                np.where(
                    is_first,
                    np.minimum(min_lcp, min_lcp_since_last[slot_symbols]),
                    min_lcp,
                )
                + 1
            )

        span = slice(*np.searchsorted(indices, [block_start, block_start + len(block)]))
        suffix_ids = np.arange(span.start, span.stop)
        rows = indices[span] - block_start
        buckets, slots = symbols[rows].astype(np.int64), _sorted_positions(
            rows, symbols, order
        )
        bwt_symbols[span], ranks[span], lcp_prev[span] = (
            buckets,
            total_counts[buckets] + slots - bounds[buckets],
            compute_extended_lcp(slots, buckets),
        )

        pending_symbols = distinct_symbols[pending_ids[distinct_symbols] >= 0]
        lcp_next[pending_ids[pending_symbols]] = compute_extended_lcp(
            bounds[pending_symbols], pending_symbols
        )
        has_next = slots + 1 < bounds[buckets + 1]
        lcp_next[suffix_ids[has_next]] = compute_extended_lcp(
            slots[has_next] + 1, buckets[has_next]
        )
        pending_ids[pending_symbols] = -1
        pending_ids[buckets[~has_next]] = suffix_ids[~has_next]

        min_lcp_since_last = np.minimum(min_lcp_since_last, lcp.min())
        min_lcp_since_last[distinct_symbols] = _range_minimum(
            lcp, order[bounds[distinct_symbols + 1] - 1] + 1, len(block)
        )
        total_counts += counts
    return (
        num_empty_suffixes
        + lengths_to_offsets(total_counts[1:])[bwt_symbols - 1]
        + ranks,
        lcp_prev,
        lcp_next,
    )


def _sorted_positions(
    rows: np.ndarray, symbols: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the positions of `rows` after the block is stably sorted by symbol. `rows` must be ascending."""
    is_selected = np.zeros(len(symbols), bool)
    slots = np.empty_like(rows)
    is_selected[rows] = True
    slots[np.argsort(symbols[rows], kind="stable")] = np.flatnonzero(
        is_selected.take(order)
    )
    return slots


def _range_minimum(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray | int
) -> np.ndarray:
    """Return the minimum of each range, or the value at its start if the range is empty.

    `reduceat` also reduces the gaps between ranges. Passing ascending ranges in reverse order keeps those gaps empty.
    """
    bounds = np.empty(2 * len(starts), np.int64)
    bounds[-2::-2], bounds[::-2] = starts, stops
    return np.minimum.reduceat(values, bounds)[-2::-2]


def _merge_rows(
    blocks: Iterable[tuple[int, np.ndarray]],
    new_rows: np.ndarray,
    indices: np.ndarray,
    lcp_next: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield blocks with `new_rows` inserted at `indices`, updating the LCP of each old row that follows a new one."""
    successors = indices - np.arange(len(indices))
    high = 0
    for block_start, block in blocks:
        low, high = np.searchsorted(successors, [block_start, block_start + len(block)])
        block["shared"][successors[low:high] - block_start] = lcp_next[low:high]
        is_old = np.ones(len(block) + high - low, bool)
        insert_indices = indices[low:high] - block_start - low
        is_old[insert_indices] = False
        merged = np.empty(len(is_old), np.uint64)
        merged[is_old], merged[insert_indices] = block.view(np.uint64), new_rows[
            low:high
        ].view(np.uint64)
        yield merged
    yield new_rows[high:]


class _RowFile:
    """A temporary file of rows that is only read sequentially or fully rewritten. Each task attempt has its own."""

    def __init__(self, work_dir: str, block_rows: int):
        self._files, root = resolve_file_system(work_dir)
        self._folder = f"{root}/{uuid.uuid4().hex}"
        self._block_rows = block_rows
        self._rows = self._version = 0

    def __enter__(self) -> "_RowFile":
        self._files.create_dir(self._folder)
        return self

    def __exit__(self, *_) -> None:
        self._files.delete_dir(self._folder)

    def blocks(self) -> Iterator[tuple[int, np.ndarray]]:
        with self._files.open_input_stream(f"{self._folder}/{self._version}") as source:
            for block_start in range(0, self._rows, self._block_rows):
                block = np.empty(
                    min(self._block_rows, self._rows - block_start), ROW_DTYPE
                )
                source.readinto(block.view(np.uint8))
                yield block_start, block

    def replace(self, blocks: Iterable[np.ndarray]) -> None:
        with self._files.open_output_stream(
            f"{self._folder}/{self._version + 1}"
        ) as sink:
            bytes_written = sum(sink.write(block.view(np.uint8)) for block in blocks)
        if self._version:
            self._files.delete_file(f"{self._folder}/{self._version}")
        self._rows, self._version = (
            bytes_written // ROW_DTYPE.itemsize,
            self._version + 1,
        )
