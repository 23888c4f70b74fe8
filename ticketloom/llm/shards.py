"""Hash-partition a corpus into shards of a few megabytes that exchange packed messages.

A shard's documents and their order are deterministic across tasks and recomputation. A shard can therefore send a
single message for a value it contains many times, and replies can refer to shard-local positions. This limits skew:
however frequent a shingle or passage is, a receiver gets it at most once per shard.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64, zeroifnull

from ticketloom.llm.buffers import (
    flatten,
    to_list_array,
    lengths_to_offsets,
    to_binary_array,
)

SHARD_BYTES = 4 * 2**20
MESSAGE_SCHEMA = "receiver int, sender int, records array<binary>, text binary"

_MIN_SHARD_BYTES = 2**16
_BYTES_PER_ROW = 64
_SHARD_GROWTH_THRESHOLD = 256
_MAX_GROWTH_FACTOR = 3
_SHARDS_PER_CORE = 4
_LOCAL_COUNT_DTYPE = np.dtype([("tail", "<u4"), ("count", "<u2")])
_TOTAL_COUNT_DTYPE = np.dtype([("tail", "<u4"), ("count", "<u4")])


class ShardedCorpus:
    """Documents (`doc_id`, `text`) hash-partitioned into shards. Callbacks receive a shard sorted by id, nulls last."""

    def __init__(self, docs: DataFrame, shard_bytes: int = SHARD_BYTES):
        self._docs = docs.select(
            col("doc_id").cast("bigint"), col("text").cast("string").cast("binary")
        )
        total_bytes = (
            self._docs.agg(
                F.sum(zeroifnull(octet_length("text")) + _BYTES_PER_ROW)
            ).first()[0]
            or 1
        )
        target_parallelism = (
            _SHARDS_PER_CORE * docs.sparkSession.sparkContext.defaultParallelism
        )
        self.count = max(
            compute_shard_count(total_bytes, shard_bytes),
            min(target_parallelism, total_bytes // _MIN_SHARD_BYTES),
        )

    def _grouped(self) -> GroupedData:
        shard_id = pmod(xxhash64("doc_id", "text"), lit(self.count)).cast("int")
        return self._docs.withColumn("shard", shard_id).groupBy("shard")

    def apply(
        self, func: Callable[[int, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Call `func(shard_id, docs)` for every shard."""
        return self._grouped().applyInArrow(
            lambda key, docs: func(key[0].as_py(), _sort_documents(docs)), schema
        )

    def deliver(
        self,
        messages: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call `func(shard_id, docs, inbox)` with each shard's messages. Texts are shuffled only once per query."""
        cogrouped = self._grouped().cogroup(messages.groupBy("receiver"))
        return cogrouped.applyInArrow(
            lambda key, docs, inbox: func(key[0].as_py(), _sort_documents(docs), inbox),
            schema,
        )

    def tally(self, fingerprint_func: Callable[[pa.Table], np.ndarray]) -> DataFrame:
        """Count fingerprints across all shards and return the totals as messages; see `lookup_corpus_counts`."""
        num_buckets = self.count

        def count_local_fingerprints(shard_id: int, docs: pa.Table) -> pa.Table:
            fingerprints, counts = np.unique(fingerprint_func(docs), return_counts=True)
            return pack_messages(
                shard_id,
                assign_buckets(fingerprints, num_buckets),
                _build_count_records(fingerprints, counts, _LOCAL_COUNT_DTYPE),
            )

        return answer(
            self.apply(count_local_fingerprints, MESSAGE_SCHEMA), _aggregate_counts
        )


def compute_shard_count(total_bytes: int, shard_bytes: int = SHARD_BYTES) -> int:
    """Return the number of shards for a corpus of `total_bytes`.

    The message exchange is all-to-all. For a large corpus, shard size therefore grows with the square root of corpus
    size to keep the message count linear, up to the per-task limit of three times `shard_bytes`.
    """
    base_count = total_bytes / shard_bytes
    return math.ceil(
        max(
            min(base_count, math.sqrt(base_count * _SHARD_GROWTH_THRESHOLD)),
            base_count / _MAX_GROWTH_FACTOR,
        )
    )


def _sort_documents(docs: pa.Table) -> pa.Table:
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def assign_buckets(fingerprints: np.ndarray, num_buckets: int) -> np.ndarray:
    """Assign each fingerprint to a bucket based on its upper 32 bits."""
    return (
        (fingerprints >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)
    ).astype(np.int64)


def pack_messages(
    sender: int,
    receivers: np.ndarray,
    records: np.ndarray,
    texts: pa.Array | None = None,
) -> pa.Table:
    """Build one message per receiver, serializing each record field and the texts into one byte string each.

    The texts are compressed here because Spark's shuffle codec has no entropy coder and compresses them poorly.
    """
    order = np.argsort(receivers, kind="stable")
    unique_receivers, group_starts = np.unique(receivers[order], return_index=True)
    group_offsets = np.append(group_starts, len(order))
    compressed_texts = pa.nulls(len(unique_receivers), pa.binary())
    if texts is not None:
        data, offsets = flatten(texts.take(order))
        compressor = zstandard.ZstdCompressor(level=1)
        compressed_texts = pa.array(
            map(
                compressor.compress,
                to_binary_array(data, offsets[group_offsets]).to_pylist(),
            ),
            pa.binary(),
        )
    senders = np.full(len(unique_receivers), sender, np.int32)
    fields = [
        to_binary_array(records[name][order], group_offsets)
        for name in records.dtype.names
    ]
    interleaved_indices = (
        np.arange(len(fields) * len(unique_receivers))
        .reshape(len(fields), -1)
        .T.ravel()
    )
    fields_by_message = pa.concat_arrays(fields).take(interleaved_indices)
    columns = [
        unique_receivers.astype(np.int32),
        senders,
        to_list_array(fields_by_message, len(fields) * np.arange(len(group_offsets))),
        compressed_texts,
    ]
    return pa.table(columns, ["receiver", "sender", "records", "text"])


def unpack_records(inbox: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the messages and return all records, along with the sender of each."""
    fields = [flatten(pc.list_element(inbox["records"], i)) for i in range(len(dtype))]
    records = np.rec.fromarrays(
        [data.view(dtype[i]) for i, (data, _) in enumerate(fields)], dtype
    )
    return records, np.repeat(
        inbox["sender"].to_numpy(), np.diff(fields[0][1]) // dtype[0].itemsize
    )


def unpack_texts(inbox: pa.Table, lengths: np.ndarray) -> pa.Array:
    """Decompress the texts sent with the records and split them by `lengths`."""
    content = b"".join(
        map(zstandard.ZstdDecompressor().decompress, inbox["text"].to_pylist())
    )
    return to_binary_array(
        np.frombuffer(content, np.uint8), lengths_to_offsets(lengths)
    )


def answer(messages: DataFrame, func: Callable[[int, pa.Table], pa.Table]) -> DataFrame:
    """Group messages by receiving bucket and return the replies produced by `func(bucket, inbox)`."""
    return messages.groupBy("receiver").applyInArrow(
        lambda key, inbox: func(key[0].as_py(), inbox), MESSAGE_SCHEMA
    )


def lookup_corpus_counts(
    fingerprints: np.ndarray, totals: pa.Table, num_buckets: int
) -> np.ndarray:
    """Look up the corpus-wide count of each of a shard's fingerprints in its messages from `tally`.

    Only the bucket and the lower 32 bits of a fingerprint are shuffled, so rare collisions can overestimate a count,
    but never underestimate it.
    """
    records, senders = unpack_records(totals, _TOTAL_COUNT_DTYPE)
    repeated_keys = senders.astype(np.int64) << 32 | records["tail"]
    lookup_keys = assign_buckets(fingerprints, num_buckets) << 32 | fingerprints.astype(
        np.uint32
    )
    indices = pc.index_in(lookup_keys, pa.array(repeated_keys)).fill_null(
        len(repeated_keys)
    )
    return np.append(records["count"], 1)[indices.to_numpy()]


def _build_count_records(
    fingerprints: np.ndarray, counts: np.ndarray, dtype: np.dtype
) -> np.ndarray:
    clipped_counts = np.minimum(counts, np.iinfo(dtype["count"]).max)
    return np.rec.fromarrays([fingerprints.astype(np.uint32), clipped_counts], dtype)


def _aggregate_counts(bucket: int, inbox: pa.Table) -> pa.Table:
    records, senders = unpack_records(inbox, _LOCAL_COUNT_DTYPE)
    group_ids = pa.array(records["tail"].copy()).dictionary_encode().indices.to_numpy()
    totals = np.bincount(group_ids, records["count"])[group_ids]
    is_repeated = totals > 1
    return pack_messages(
        bucket,
        senders[is_repeated],
        _build_count_records(
            records["tail"][is_repeated], totals[is_repeated], _TOTAL_COUNT_DTYPE
        ),
    )
