"""Remove passages that already occur in an earlier document, using byte-level suffix arrays."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ticketloom.llm.buffers import (
    flatten,
    lengths_to_offsets,
    concat_ranges,
    to_binary_array,
)
from ticketloom.llm.collection_bwt import iter_sorted_suffixes
from ticketloom.llm.hashing import LANE_BYTES, hash_windows, sliding_uint64
from ticketloom.llm.minimisers import (
    HOT_MINIMISER_RUNS,
    SPANS_TYPE,
    Bucket,
    WindowMatches,
    RepeatSearch,
    covered_spans,
)
from ticketloom.llm.shards import SHARD_BYTES, ShardedCorpus
from ticketloom.scaling.storage import new_scratch_path


def remove_earlier_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = SHARD_BYTES,
    hot_runs: int = HOT_MINIMISER_RUNS,
    work_dir: str | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` that also occurs in a document with a smaller `doc_id`.

    Returns one row per input row: `doc_id`, `n_bytes`, `n_removed`, the removed `spans` and the `kept` bytes. A span
    may split a multi-byte character, so `kept` is binary. Duplicates are detected on the original input and never
    cross document boundaries.

    Suffixes are partitioned by the minimiser of their first `min_bytes` bytes, so those sharing that prefix land in
    the same bucket. A bucket holds only short excerpts, so its column-wise suffix array construction takes fewer than
    2 x `min_bytes` steps regardless of document length. Temporary files are written to `work_dir`, which defaults to
    the shared scratch directory.

    A null text is treated as empty, and null ids sort last. Rows with the same id, such as duplicate rows, are not
    deduplicated against each other, nor is a document against itself. Other columns are ignored; empty input returns
    an empty result.
    """
    if min_bytes < LANE_BYTES:
        raise ValueError(f"min_bytes must be at least {LANE_BYTES}.")
    find_matches = partial(
        _find_first_occurrences,
        min_bytes,
        work_dir or new_scratch_path(docs.sparkSession),
    )
    search = RepeatSearch(
        _ByteSequence,
        find_matches,
        min_bytes,
        max(LANE_BYTES, min_bytes // 2),
        hot_runs,
    )
    schema = f"doc_id bigint, n_bytes bigint, n_removed bigint, spans {SPANS_TYPE}, kept binary"
    return search.run(ShardedCorpus(docs, shard_bytes), _cut, schema)


class _ByteSequence:
    def __init__(self, texts: pa.ChunkedArray):
        self.data, self.offsets = flatten(texts)

    def seed_hashes(self, start: int, stop: int, seed_length: int) -> np.ndarray:
        return hash_windows(
            sliding_uint64(self.data[start:stop])[: 1 - LANE_BYTES].copy(),
            seed_length,
            LANE_BYTES,
        )

    def spell(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        max_length = lengths.max(initial=1)
        padded_excerpts = np.lib.stride_tricks.sliding_window_view(
            np.pad(self.data, (0, max_length)), max_length
        )[starts]
        return to_binary_array(
            padded_excerpts[np.arange(max_length) < lengths[:, None]],
            lengths_to_offsets(lengths),
        )


def _find_first_occurrences(
    min_bytes: int, work_dir: str, bucket: Bucket
) -> WindowMatches:
    """Find the earliest document containing each window in the bucket.

    Suffixes with a common prefix of `min_bytes` are adjacent in the suffix array, so each such run shares one earliest
    document. An excerpt with a unique key cannot match another and is excluded from the sort.
    """
    first_doc = np.repeat(bucket.first_doc, bucket.windows)
    _, key_indices, excerpts_per_key = np.unique(
        bucket.key, return_inverse=True, return_counts=True
    )
    candidates = np.flatnonzero(excerpts_per_key[key_indices] > 1)
    if len(candidates):
        data, offsets = flatten(bucket.texts.take(candidates))
        window_counts = bucket.windows[candidates]
        position_to_window = np.full(len(data) + 1, -1, np.int32)
        position_to_window[concat_ranges(offsets[:-1], window_counts)] = concat_ranges(
            lengths_to_offsets(bucket.windows)[candidates], window_counts
        )

        sorted_windows = []
        is_run_start = []
        num_empty_suffixes = len(candidates)
        for block in iter_sorted_suffixes(data, offsets, work_dir):
            block, num_empty_suffixes = block[num_empty_suffixes:], max(
                0, num_empty_suffixes - len(block)
            )
            window_indices = position_to_window[block["position"]]
            sorted_windows.append(window_indices[window_indices >= 0])
            is_run_start.append(block["shared"][window_indices >= 0] < min_bytes)
        sorted_windows = np.concatenate(sorted_windows)
        is_run_start = np.concatenate(is_run_start)
        first_doc_per_run = np.minimum.reduceat(
            first_doc[sorted_windows], np.flatnonzero(is_run_start)
        )
        first_doc[sorted_windows] = first_doc_per_run[np.cumsum(is_run_start) - 1]
    return WindowMatches(first_doc, np.zeros(len(first_doc), bool))


def _cut(docs: pa.Table, text: _ByteSequence, covered: np.ndarray) -> pa.Table:
    spans, removed_counts = covered_spans(covered, text.offsets)
    byte_counts = np.diff(text.offsets)
    deduped_bytes = to_binary_array(
        text.data[~covered], lengths_to_offsets(byte_counts - removed_counts)
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": byte_counts,
            "n_removed": removed_counts,
            "spans": spans,
            "kept": deduped_bytes,
        }
    )
