"""Remove all occurrences of duplicate word sequences in a corpus, using exact counts in super-k-mer buckets."""

from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ticketloom.llm.buffers import (
    flatten,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_binary_array,
)
from ticketloom.llm.hashing import hash_spans, hash_windows
from ticketloom.llm.minimisers import (
    HOT_MINIMISER_RUNS,
    SPANS_TYPE,
    Bucket,
    WindowMatches,
    RepeatSearch,
    covered_spans,
)
from ticketloom.llm.shards import SHARD_BYTES, ShardedCorpus
from ticketloom.llm.words import is_word_byte, find_word_spans


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 35,
    keep_spacing: bool = True,
    shard_bytes: int = SHARD_BYTES,
    hot_runs: int = HOT_MINIMISER_RUNS,
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that occurs more than once in the corpus.

    Returns one row per input row: `doc_id`, `n_words`, `n_removed`, the removed `spans` as word offsets, and the
    remaining `text`. Retained words keep their trailing whitespace, or are joined by single spaces if `keep_spacing`
    is false. Duplicates are detected on the original input. Fingerprints are used only for partitioning: each bucket
    sorts the actual words, so matching is exact.

    A null text has no words and produces an empty text. Ids do not affect matching and may be null; duplicate rows
    are treated like any other duplicate text. Long texts are not truncated. Other columns are ignored; empty input
    returns an empty result.
    """
    if window < 1:
        raise ValueError("window must be positive.")
    search = RepeatSearch(
        _WordSequence,
        partial(_count_by_prefix_doubling, window),
        window,
        max(1, window // 4),
        hot_runs,
    )
    schema = f"doc_id bigint, n_words bigint, n_removed bigint, spans {SPANS_TYPE}, text string"
    return search.run(
        ShardedCorpus(docs, shard_bytes), partial(_cut, keep_spacing), schema
    )


class _WordSequence:
    def __init__(self, texts: pa.ChunkedArray):
        self.data, self.byte_offsets = flatten(texts)
        self.starts, self.lengths, self.offsets = find_word_spans(
            self.data, self.byte_offsets
        )

    @cached_property
    def words(self) -> pa.Array:
        return to_binary_array(
            self.data[is_word_byte(self.data)], lengths_to_offsets(self.lengths)
        )

    def seed_hashes(self, start: int, stop: int, seed_length: int) -> np.ndarray:
        starts = self.starts[start:stop]
        lengths = self.lengths[start:stop]
        chunk = self.data[starts[0] : starts[-1] + lengths[-1]]
        return hash_windows(hash_spans(chunk, starts - starts[0], lengths), seed_length)

    def spell(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        return pc.binary_join(
            to_list_array(
                self.words.take(concat_ranges(starts, lengths)),
                lengths_to_offsets(lengths),
            ),
            b" ",
        )


def _count_by_prefix_doubling(window: int, bucket: Bucket) -> WindowMatches:
    """Find duplicate windows by prefix doubling: rank ever longer word sequences until ranks identify full windows."""
    words = pc.split_pattern(bucket.texts, b" ").flatten()
    ranks = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    prefix_length = 1
    while prefix_length < window:
        step = min(prefix_length, window - prefix_length)
        ranks = np.unique(ranks[:-step] << 32 | ranks[step:], return_inverse=True)[1]
        prefix_length += step
    ranks = ranks[
        concat_ranges(
            lengths_to_offsets(bucket.windows + window - 1)[:-1], bucket.windows
        )
    ]
    occurrences = np.bincount(ranks, np.repeat(1 + bucket.has_copies, bucket.windows))
    return WindowMatches(
        np.repeat(bucket.first_doc, bucket.windows), occurrences[ranks] > 1
    )


def _cut(
    keep_spacing: bool, docs: pa.Table, text: _WordSequence, covered: np.ndarray
) -> pa.Table:
    spans, removed_counts = covered_spans(covered, text.offsets)
    word_counts = np.diff(text.offsets)
    words = text.words
    separator = b" "
    if keep_spacing:
        boundaries = np.union1d(text.starts, text.byte_offsets)
        words = to_binary_array(text.data, boundaries).take(
            np.searchsorted(boundaries, text.starts)
        )
        separator = b""
    deduped_texts = pc.binary_join(
        to_list_array(
            words.filter(~covered), lengths_to_offsets(word_counts - removed_counts)
        ),
        separator,
    ).view(pa.string())
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_words": word_counts,
            "n_removed": removed_counts,
            "spans": spans,
            "text": deduped_texts,
        }
    )
