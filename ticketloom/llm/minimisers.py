"""Find duplicate windows in a corpus using minimisers, without shuffling every window.

A window's minimiser is the smallest hash among the shorter seeds it contains, so identical windows have identical
minimisers. Consecutive windows usually share a minimiser, and each such run (a super-k-mer) is shuffled as a single
string to the minimiser's bucket. A run whose minimiser occurs only once in the corpus cannot match and is not shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ticketloom.llm.buffers import (
    flatten,
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    batch_slices_by_size,
    concat_ranges,
)
from ticketloom.llm.hashing import hash_spans, mix64
from ticketloom.llm.shards import (
    MESSAGE_SCHEMA,
    ShardedCorpus,
    answer,
    assign_buckets,
    lookup_corpus_counts,
    pack_messages,
    unpack_records,
    unpack_texts,
)

SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"
HOT_MINIMISER_RUNS = 20_000

_WINDOWS_PER_BATCH = 2**15
_RUN_DTYPE = np.dtype(
    [
        ("start", "<i4"),
        ("windows", "<i2"),
        ("bytes", "<i4"),
        ("has_copies", "?"),
        ("key", "<u4"),
        ("doc_id", "<i8"),
    ]
)
# A mark flags a range of a shard's windows as duplicates, or as inheriting the result of the windows at offset `like`.
_MARK_DTYPE = np.dtype([("start", "<i4"), ("windows", "<i4"), ("like", "<i4")])
_REPEATED = -1


class SymbolSequence(Protocol):
    """A shard's texts concatenated into one sequence of symbols, such as bytes or words."""

    offsets: np.ndarray

    def seed_hashes(self, start: int, stop: int, seed_length: int) -> np.ndarray:
        """Hash every n-gram of `seed_length` symbols between `start` and `stop`."""

    def spell(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Serialize symbol spans to byte strings that are equal only if their symbols are equal."""


class Bucket(NamedTuple):
    """The distinct strings in a bucket, with per-string metadata."""

    texts: pa.Array
    windows: np.ndarray
    key: np.ndarray
    first_doc: np.ndarray
    has_copies: np.ndarray


class WindowMatches(NamedTuple):
    """For each window in a bucket: the first document that contains it, and whether to remove it there as well."""

    first_doc: np.ndarray
    goes_from_first: np.ndarray


@dataclass(frozen=True)
class RepeatSearch:
    """Finds the symbols covered by duplicate windows.

    `read` converts texts to symbols, and `examine` finds the matches among a bucket's windows. To limit skew, the runs
    of a minimiser with more than `hot_runs` runs are split into single windows and hash-partitioned by content.
    """

    read: Callable[[pa.ChunkedArray], SymbolSequence]
    examine: Callable[[Bucket], WindowMatches]
    window: int
    seed: int
    hot_runs: int = HOT_MINIMISER_RUNS

    def run(
        self,
        shards: ShardedCorpus,
        finalize: Callable[[pa.Table, SymbolSequence, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Run the search and call `finalize(docs, symbols, covered_mask)` on each shard."""

        def finalize_shard(_: int, docs: pa.Table, marks: pa.Table) -> pa.Table:
            symbols = self.read(docs["text"])
            return finalize(docs, symbols, self._covered(marks, symbols.offsets[-1]))

        minimiser_counts = shards.tally(
            lambda docs: self._runs(self.read(docs["text"]))[2]
        )
        runs = shards.deliver(
            minimiser_counts, partial(self._send_runs, shards.count), MESSAGE_SCHEMA
        )
        return shards.deliver(answer(runs, self._mark_repeats), finalize_shard, schema)

    def _runs(
        self, symbols: SymbolSequence
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each run's start, window count and minimiser, and whether the minimiser recurs within the run.

        Minimisers recur in periodic text, where a run can contain duplicates of its own windows. Such runs are split
        to the normal maximum length.
        """
        offsets = symbols.offsets
        seeds_per_window = self.window - self.seed + 1
        num_windows = max(0, offsets[-1] - self.window + 1)
        is_start, recurs = np.zeros((2, num_windows + 1), bool)
        is_start[
            np.clip(np.append(offsets, offsets - self.window + 1), 0, num_windows)
        ] = True
        minimisers = [np.empty(0, np.uint64)]
        for batch_start in range(0, num_windows, _WINDOWS_PER_BATCH):
            first = max(0, batch_start - 1)
            stop = min(batch_start + _WINDOWS_PER_BATCH, num_windows)
            hashes = symbols.seed_hashes(first, stop + self.window - 1, self.seed)
            min_hashes = _sliding_minimum(hashes, seeds_per_window)
            recurs[first + 1 : stop] = hashes[seeds_per_window:] == min_hashes[:-1]
            is_start[first + 1 : stop] |= min_hashes[1:] != min_hashes[:-1]
            minimisers.append(
                min_hashes[batch_start - first :][is_start[batch_start:stop]]
            )

        boundaries = np.flatnonzero(is_start)
        starts = boundaries[:-1]
        window_counts = np.diff(boundaries)
        in_one_text = (
            starts + self.window <= offsets[np.searchsorted(offsets, starts, "right")]
        )
        chunk_counts = np.where(
            in_one_text, (window_counts + seeds_per_window - 1) // seeds_per_window, 0
        )
        run_ids = lengths_to_segment_ids(chunk_counts)
        chunk_offsets = concat_ranges(0, chunk_counts) * seeds_per_window
        # Rehash the minimisers: they are biased toward small values, which would skew the first buckets.
        keys = mix64(np.concatenate(minimisers))
        is_periodic = np.logical_or.reduceat(recurs, starts)
        return (
            starts[run_ids] + chunk_offsets,
            np.minimum(window_counts[run_ids] - chunk_offsets, seeds_per_window),
            keys[run_ids],
            is_periodic[run_ids],
        )

    def _send_runs(
        self,
        num_buckets: int,
        shard_id: int,
        docs: pa.Table,
        minimiser_counts: pa.Table,
    ) -> pa.Table:
        """Emit each distinct run once. Later duplicates within the shard become marks addressed to the shard itself."""
        symbols = self.read(docs["text"])
        starts, window_counts, minimisers, is_periodic = self._runs(symbols)
        counts = np.maximum(
            lookup_corpus_counts(minimisers, minimiser_counts, num_buckets),
            1 + is_periodic,
        )
        starts, window_counts, minimisers, counts = (
            column[counts > 1] for column in (starts, window_counts, minimisers, counts)
        )
        doc_ids = docs["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        doc_ids = doc_ids[np.searchsorted(symbols.offsets, starts, "right") - 1]

        content_ids = (
            symbols.spell(starts, window_counts + self.window - 1)
            .dictionary_encode()
            .indices.to_numpy()
        )
        _, first_indices, occurrences = np.unique(
            content_ids, return_index=True, return_counts=True
        )
        original_ids = first_indices[content_ids]
        references = np.where(
            doc_ids > doc_ids[original_ids], _REPEATED, starts[original_ids]
        )
        marks = np.rec.fromarrays([starts, window_counts, references], _MARK_DTYPE)[
            starts != starts[original_ids]
        ]
        messages = [pack_messages(shard_id, np.full(len(marks), shard_id), marks)]

        chunk_counts = np.where(
            counts[first_indices] > self.hot_runs, window_counts[first_indices], 1
        )
        for batch_slice in batch_slices_by_size(chunk_counts, 2 * _WINDOWS_PER_BATCH):
            run_ids = np.repeat(first_indices[batch_slice], chunk_counts[batch_slice])
            is_hot = counts[run_ids] > self.hot_runs
            chunk_starts = starts[run_ids] + concat_ranges(0, chunk_counts[batch_slice])
            chunk_windows = np.where(is_hot, 1, window_counts[run_ids])
            texts = symbols.spell(chunk_starts, chunk_windows + self.window - 1)
            keys = minimisers[run_ids]
            data, offsets = flatten(texts)
            keys[is_hot] = hash_spans(
                data, offsets[:-1][is_hot], np.diff(offsets)[is_hot]
            )
            fields = [
                chunk_starts,
                chunk_windows,
                np.diff(offsets),
                occurrences[content_ids[run_ids]] > 1,
                keys.astype(np.uint32),
                doc_ids[run_ids],
            ]
            messages.append(
                pack_messages(
                    shard_id,
                    assign_buckets(keys, num_buckets),
                    np.rec.fromarrays(fields, _RUN_DTYPE),
                    texts,
                )
            )
        return pa.concat_tables(messages)

    def _mark_repeats(self, bucket_id: int, messages: pa.Table) -> pa.Table:
        local_marks = messages.filter(pc.field("text").is_null())
        messages = messages.filter(pc.field("text").is_valid())
        if not messages.num_rows:
            return local_marks
        runs, source_shards = unpack_records(messages, _RUN_DTYPE)
        texts = unpack_texts(messages, runs["bytes"]).dictionary_encode()
        content_ids = texts.indices.to_numpy()
        doc_order = np.argsort(runs["doc_id"])
        first_runs = runs[
            doc_order[np.unique(content_ids[doc_order], return_index=True)[1]]
        ]
        has_copies = np.bincount(content_ids, 1 + runs["has_copies"]) > 1
        window_counts = first_runs["windows"].astype(np.int64)
        matches = self.examine(
            Bucket(
                texts.dictionary,
                window_counts,
                first_runs["key"],
                first_runs["doc_id"],
                has_copies,
            )
        )

        run_ids = lengths_to_segment_ids(runs["windows"])
        window_ids = concat_ranges(
            lengths_to_offsets(window_counts)[content_ids], runs["windows"]
        )
        is_duplicate = matches.goes_from_first[window_ids] | (
            matches.first_doc[window_ids] < runs["doc_id"][run_ids]
        )
        positions = (
            source_shards[run_ids].astype(np.int64) << 32
            | concat_ranges(runs["start"], runs["windows"])
        )[is_duplicate]
        range_starts = np.flatnonzero(np.diff(positions, prepend=-2) != 1)
        fields = [
            positions[range_starts].astype(np.int32),
            np.diff(range_starts, append=len(positions)),
            np.full(len(range_starts), _REPEATED),
        ]
        marks = pack_messages(
            bucket_id,
            positions[range_starts] >> 32,
            np.rec.fromarrays(fields, _MARK_DTYPE),
        )
        return pa.concat_tables([local_marks.cast(marks.schema), marks])

    def _covered(self, messages: pa.Table, num_symbols: int) -> np.ndarray:
        marks, _ = unpack_records(messages, _MARK_DTYPE)
        direct = marks[marks["like"] == _REPEATED]
        inherited = marks[marks["like"] != _REPEATED]
        padded_mask = np.ones(num_symbols + self.window - 1, bool)
        keep_mask = padded_mask[self.window - 1 :]
        keep_mask[concat_ranges(direct["start"], direct["windows"])] = False
        keep_mask[concat_ranges(inherited["start"], inherited["windows"])] = keep_mask[
            concat_ranges(inherited["like"], inherited["windows"])
        ]
        return ~_sliding_minimum(padded_mask, self.window)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def covered_spans(
    covered_mask: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return each text's maximal covered spans (zero-based, half-open) and their total length."""
    padded_mask = np.concatenate([[False], covered_mask, [False]])
    is_boundary = padded_mask[1:] != padded_mask[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & padded_mask[1:])
    stops = np.flatnonzero(is_boundary & padded_mask[:-1])
    span_offsets = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, stops - text_starts], ["start", "stop"]
    )
    return to_list_array(spans, span_offsets), np.diff(
        lengths_to_offsets(stops - starts)[span_offsets]
    )
