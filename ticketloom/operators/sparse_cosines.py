"""Exact neighbour counts for sparse vectors, using prefix filtering (Bayardo et al. 2007).

With columns ordered from rare to common, cosine similarity is bounded by the product of the two suffix norms from the
first shared column on. Each pair is therefore compared once, at that column, and only if the bound meets the threshold.
"""

import numpy as np

from ticketloom.functions.vectors import APPROX_MARGIN, Entries, chunk_slices

_CANDIDATE_BATCH_SIZE = 2_048
_QUERY_BATCH_SIZE = 128


class _InvertedIndex:
    """Map each column rank to the unit vectors whose suffix norm at that column is at least their `min_norms` value."""

    def __init__(
        self, unit_vectors: Entries, column_ranks: np.ndarray, min_norms: np.ndarray
    ):
        order = np.argsort(
            unit_vectors.rows * len(column_ranks) + column_ranks[unit_vectors.columns],
            kind="stable",
        )
        rows = unit_vectors.rows
        columns = column_ranks[unit_vectors.columns[order]]
        values = unit_vectors.values[order]
        self.units = Entries(unit_vectors.shape, rows, columns, values)
        cumulative_squares = np.append(0, np.cumsum(values**2))
        suffix_norms = (
            np.sqrt(
                cumulative_squares[self.units.starts[rows + 1]]
                - cumulative_squares[:-1]
            )
            + APPROX_MARGIN
        )
        postings = np.flatnonzero(suffix_norms >= min_norms[rows])
        postings = postings[
            np.lexsort(
                [min_norms[rows[postings]] / suffix_norms[postings], columns[postings]]
            )
        ]
        self._rows = rows[postings]
        self._left = suffix_norms[postings]
        self._starts = np.searchsorted(
            columns[postings], np.arange(len(column_ranks) + 1)
        )
        self.sizes = np.diff(self._starts)

    def of(self, column: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a column's posting list as rows and suffix norms, by descending ratio of suffix norm to minimum."""
        postings = slice(*self._starts[column : column + 2])
        return self._rows[postings], self._left[postings]

    def matrix(
        self, rows: np.ndarray, column: int, sentinel: float, dtype: type = np.float32
    ) -> np.ndarray:
        """Return `rows` as a dense matrix, with non-zero values before `column` replaced by `sentinel`."""
        selected = self.units.take(rows)
        return selected.with_values(
            np.where(selected.columns < column, sentinel, selected.values)
        ).to_matrix(dtype)


def count_sparse_neighbors(
    queries: Entries, candidates: Entries, thresholds: np.ndarray, weights: np.ndarray
) -> np.ndarray | None:
    """Return each query's weighted count of candidates whose cosine similarity meets the candidate's threshold.

    Returns None if prefix filtering would not reduce the number of comparisons.
    """
    if thresholds.min() <= APPROX_MARGIN:
        return None
    column_counts = [
        np.bincount(vectors.columns, minlength=candidates.shape[1])
        for vectors in (queries, candidates)
    ]
    column_ranks = np.argsort(np.argsort(column_counts[0] * column_counts[1]))
    query_index = _InvertedIndex(
        queries.unit(), column_ranks, np.full(queries.shape[0], thresholds.min())
    )
    candidate_index = _InvertedIndex(candidates.unit(), column_ranks, thresholds)
    if (
        query_index.sizes @ candidate_index.sizes
        > queries.shape[0] * candidates.shape[0]
    ):
        return None

    counts = np.zeros(queries.shape[0], np.int64)
    for column in np.flatnonzero(query_index.sizes * candidate_index.sizes):
        (query_rows, query_norms), (candidate_rows, candidate_norms) = query_index.of(
            column
        ), candidate_index.of(column)
        for candidate_slice in chunk_slices(len(candidate_rows), _CANDIDATE_BATCH_SIZE):
            required_norms = (
                thresholds[candidate_rows[candidate_slice]]
                / candidate_norms[candidate_slice]
            )
            # The sentinels (-1 and 2) push pairs that share an earlier column below any threshold, to avoid recounting.
            candidate_matrix = candidate_index.matrix(
                candidate_rows[candidate_slice][required_norms <= query_norms[0]],
                column,
                -1,
            )
            for query_slice in chunk_slices(
                np.count_nonzero(query_norms >= required_norms[0]), _QUERY_BATCH_SIZE
            ):
                query_ids = query_rows[query_slice]
                candidate_ids = candidate_rows[candidate_slice][
                    required_norms <= query_norms[query_slice.start]
                ]
                margins = (
                    query_index.matrix(query_ids, column, 2)
                    @ candidate_matrix[: len(candidate_ids)].T
                )
                margins -= thresholds[candidate_ids].astype(np.float32)
                is_neighbor = margins >= -APPROX_MARGIN
                if len(
                    borderline := np.flatnonzero(
                        is_neighbor & (margins <= APPROX_MARGIN)
                    )
                ):
                    i, j = map(np.unique, np.divmod(borderline, len(candidate_ids)))
                    exact_cosines = (
                        query_index.matrix(query_ids[i], column, 2, float)
                        @ candidate_index.matrix(candidate_ids[j], column, -1, float).T
                    )
                    is_neighbor[np.ix_(i, j)] = (
                        exact_cosines >= thresholds[candidate_ids[j]]
                    )
                has_neighbor = is_neighbor.any(axis=1)
                counts[query_ids[has_neighbor]] += (
                    is_neighbor[has_neighbor] @ weights[candidate_ids]
                )
    return counts
