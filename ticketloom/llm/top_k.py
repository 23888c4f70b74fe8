"""Exact top-k search over integer vectors, pruned by segment statistics (after Hwang, Han and Ahn 2012).

Over a segment of n components, the squared distance between two vectors is at least n times the sum of the squared
differences of their means and standard deviations. Shorter segments give tighter bounds but cost more to evaluate.

A first pass over one block of rows gives each query an initial score threshold for pruning the remaining blocks.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from ticketloom.scaling.ranking import top_k_per_group
from ticketloom.scaling.storage import materialize

METRICS = ("inner_product", "euclidean")
SEGMENT_LENGTHS = (32, 8, 2)
MAX_BLOCK_ELEMENTS = 2**20

_TOP_K_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_QUERY_BATCH_SIZE = 256
_ROW_BATCH_SIZE = 2048
_BATCH_ELEMENTS = 2**18
# Above this fraction of all pairs, a full matrix product is faster than gathering individual pairs.
_SELECTIVITY_THRESHOLD = 1 / 16
_SCORE_RANGE = np.iinfo(np.int64)


def top_k(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 5,
    metric: str = "inner_product",
    block_numbers: int = MAX_BLOCK_ELEMENTS,
) -> DataFrame:
    """Return the top `k` rows per query, excluding self-matches: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both DataFrames have a `vec_id` and an integer `vector`. The score is the inner product, or the negated squared
    distance for `euclidean`, clamped to the 64-bit range. Ties are broken by the smaller id. Each pair of query block
    and row block is processed in one task, and a block holds about `block_numbers` vector components.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. For duplicate ids, the
    lexicographically smallest vector is used. Other columns are ignored; if either input is empty, so is the result.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(f"k must be positive, and metric one of {', '.join(METRICS)}.")
    queries, rows = _drop_incomplete_vectors(queries), _drop_incomplete_vectors(rows)
    num_query_blocks = _compute_block_count(queries, block_numbers)
    min_row_blocks = math.ceil(
        rows.sparkSession.sparkContext.defaultParallelism / num_query_blocks
    )
    num_row_blocks = max(_compute_block_count(rows, block_numbers), min_row_blocks, 2)

    def assign_block(num_blocks: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")

    def search_blocks(queries_df: DataFrame, row_block_ids: range) -> DataFrame:
        def explode_range(block_ids: range) -> Column:
            return explode(sequence(lit(block_ids[0]), lit(block_ids[-1])))

        tile_keys = ["query_block", "row_block"]
        queries_df = queries_df.select(
            "*",
            assign_block(num_query_blocks).alias(tile_keys[0]),
            explode_range(row_block_ids).alias(tile_keys[1]),
        )
        candidates_df = rows.select(
            "*",
            explode_range(range(num_query_blocks)).alias(tile_keys[0]),
            assign_block(num_row_blocks).alias(tile_keys[1]),
        )
        candidates_df = candidates_df.filter(
            col("row_block").between(row_block_ids[0], row_block_ids[-1])
        )
        cogrouped = queries_df.groupBy(tile_keys).cogroup(
            candidates_df.groupBy(tile_keys)
        )
        return cogrouped.applyInArrow(
            lambda left, right: _search_tile(k, metric == "euclidean", left, right),
            _TOP_K_SCHEMA,
        )

    first_pass_df = materialize(
        search_blocks(queries.withColumn("bar", lit(None).cast("bigint")), range(1))
    )
    threshold = when(
        (F.count("*") == k) & (F.min("score") > _SCORE_RANGE.min), F.min("score")
    )
    thresholds_df = first_pass_df.groupBy(col("query_id").alias("vec_id")).agg(
        threshold.alias("bar")
    )
    second_pass_df = search_blocks(
        queries.join(thresholds_df, "vec_id", "left"), range(1, num_row_blocks)
    )
    ranked_df = top_k_per_group(
        first_pass_df.union(second_pass_df), ["query_id"], [desc("score"), "vec_id"], k
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _drop_incomplete_vectors(rows: DataFrame) -> DataFrame:
    typed_df = rows.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    return typed_df.filter(col("vec_id").isNotNull() & ~exists("vector", isnull))


def _compute_block_count(rows: DataFrame, block_numbers: int) -> int:
    count, width = rows.agg(F.count("*"), F.max(size("vector"))).first()
    return max(
        1, math.ceil(count * max(width or 0, SEGMENT_LENGTHS[0]) / block_numbers)
    )


class _VectorBlock:
    """Vectors deduplicated and sorted by id, with segment statistics ordered from coarse to fine."""

    def __init__(self, rows: pa.Table, width: int):
        list_array = rows["vector"].combine_chunks()
        matrix = np.zeros((rows.num_rows, 1 + width), np.int64)
        matrix[:, 0] = rows["vec_id"].to_numpy()
        matrix[:, 1:][
            np.arange(width) < list_array.value_lengths().to_numpy()[:, None]
        ] = list_array.flatten().to_numpy()
        if len(np.unique(matrix[:, 0])) < len(matrix):
            matrix = np.unique(matrix, axis=0)
        self.ids, first_indices = np.unique(matrix[:, 0], return_index=True)
        self.vectors = matrix[first_indices, 1:]
        self.squares = np.square(self.vectors, dtype=float).sum(axis=1)
        self.statistics = []
        for length in SEGMENT_LENGTHS:
            segments = self.vectors.reshape(len(first_indices), -1, length)
            self.statistics.append(
                math.sqrt(length)
                * np.hstack([segments.mean(axis=2), segments.std(axis=2)])
            )


def _search_tile(
    k: int, use_distance: bool, query_table: pa.Table, offered: pa.Table
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if query_table.num_rows and offered.num_rows:
        max_length = max(
            table["vector"].combine_chunks().value_lengths().to_numpy().max()
            for table in (query_table, offered)
        )
        width = max(1, math.ceil(max_length / SEGMENT_LENGTHS[0])) * SEGMENT_LENGTHS[0]
        queries = _VectorBlock(query_table, width)
        rows = _VectorBlock(offered, width)
        thresholds = np.empty(len(queries.ids))
        thresholds[np.searchsorted(queries.ids, query_table["vec_id"])] = np.nan_to_num(
            query_table["bar"].to_numpy(), nan=-np.inf
        )
        for start in range(0, len(queries.ids), _QUERY_BATCH_SIZE):
            group = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(queries.ids)))
            query, row, scores = _search_query_group(
                queries, group, rows, thresholds, k, use_distance
            )
            results.append(np.stack([queries.ids[query], rows.ids[row], scores]))
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _search_query_group(
    queries: _VectorBlock,
    group: np.ndarray,
    rows: _VectorBlock,
    thresholds: np.ndarray,
    k: int,
    use_distance: bool,
) -> np.ndarray:
    """Scan the rows in growing batches, raising each query's threshold to its k-th best score after every batch."""
    top_matches, start = np.empty((3, 0), np.int64), 0
    while start < len(rows.ids):
        stop = min(start + min(max(start, 4 * k), _ROW_BATCH_SIZE), len(rows.ids))
        query, row = _prune_candidates(
            queries,
            group,
            rows,
            np.arange(start, stop),
            thresholds[group],
            use_distance,
        )
        scores = _compute_exact_scores(queries, query, rows, row, use_distance)
        top_matches = np.hstack(
            [
                top_matches,
                np.stack([query, row, scores])[:, scores >= thresholds[query]],
            ]
        )
        top_matches = top_matches[
            :, np.lexsort((top_matches[1], ~top_matches[2], top_matches[0]))
        ]
        ranks = np.arange(top_matches.shape[1]) - np.searchsorted(
            top_matches[0], top_matches[0]
        )
        thresholds[top_matches[0, ranks == k - 1]] = top_matches[2, ranks == k - 1]
        top_matches = top_matches[:, ranks < k]
        start = stop
    return top_matches


def _prune_candidates(
    queries: _VectorBlock,
    group: np.ndarray,
    rows: _VectorBlock,
    row_batch: np.ndarray,
    thresholds: np.ndarray,
    use_distance: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs whose distance lower bound can still meet the query's threshold at every segment length.

    Twice the inner product equals the sum of the squared norms minus the squared distance, so a threshold on either
    metric reduces to a maximum distance.
    """
    query, row = np.nonzero(queries.ids[group, None] != rows.ids[row_batch])
    squared_norm_sums = queries.squares[group][query] + rows.squares[row_batch][row]
    max_squared_distance = (
        -thresholds[query]
        if use_distance
        else squared_norm_sums - 2 * thresholds[query]
    )
    min_product = (squared_norm_sums * (1 - 1e-9) - max_squared_distance) / 2
    for query_stats, row_stats in zip(queries.statistics, rows.statistics):
        is_candidate = (
            _products(query_stats[group], query, row_stats[row_batch], row)
            >= min_product
        )
        query = query[is_candidate]
        row = row[is_candidate]
        min_product = min_product[is_candidate]
    return group[query], row_batch[row]


def _products(
    own: np.ndarray, query: np.ndarray, others: np.ndarray, row: np.ndarray
) -> np.ndarray:
    """Compute the inner product of the segment statistics for each (`query`, `row`) index pair."""
    if len(query) > _SELECTIVITY_THRESHOLD * len(own) * len(others):
        return (own @ others.T)[query, row]
    return np.einsum("ij,ij->i", own[query], others[row])


def _compute_exact_scores(
    queries: _VectorBlock,
    query: np.ndarray,
    rows: _VectorBlock,
    row: np.ndarray,
    use_distance: bool,
) -> np.ndarray:
    def score_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.einsum(
            "ij,ij->i",
            *((left - right, right - left) if use_distance else (left, right)),
        )

    scores = np.empty(len(query), np.int64)
    batch_size = max(1, _BATCH_ELEMENTS // queries.vectors.shape[1])
    for start in range(0, len(query), batch_size):
        batch_slice = slice(start, start + batch_size)
        left, right = (
            queries.vectors[query[batch_slice]],
            rows.vectors[row[batch_slice]],
        )
        scores[batch_slice] = score_pairs(left, right)
        # Intermediate integer overflow wraps around and still gives the correct sum, unless the score is out of range.
        overflow_candidates = np.flatnonzero(
            queries.squares[query[batch_slice]] + rows.squares[row[batch_slice]]
            > 2.0**61
        )
        approx_scores = score_pairs(
            left[overflow_candidates].astype(float),
            right[overflow_candidates].astype(float),
        )
        scores[start + overflow_candidates[approx_scores >= _SCORE_RANGE.max]] = (
            _SCORE_RANGE.max
        )
        scores[start + overflow_candidates[approx_scores <= _SCORE_RANGE.min]] = (
            _SCORE_RANGE.min
        )
    return scores
