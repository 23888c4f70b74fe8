"""Vector arithmetic on array columns, and conversions between Arrow lists and NumPy matrices."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    coalesce,
    lit,
    sqrt,
    transform,
    try_divide,
    zip_with,
)

from ticketloom.functions.arrays import Array, let, total

# A matrix with this many rows fits in the CPU cache; a full Arrow batch does not.
ROWS_PER_CHUNK = 512
# Conservative upper bound on the error of a single-precision cosine similarity.
APPROX_MARGIN = 1e-4

_PACKED_DTYPE = np.dtype("<f4")
_WIDTH_DTYPE = np.dtype("<i4")
# Similarities within this tolerance are tied, because matrix product rounding varies with the batch shape.
_TIE_MARGIN = 1e-13
_BYTES_PER_CHUNK = 2**19
_GATHER_BATCH_SIZE = 2**17
# Up to this density, gathering the non-zero columns is faster than a dense matrix product.
_GATHER_DENSITY_THRESHOLD = 1 / 16


def dot(left: Array, right: Array) -> Column:
    """Compute the dot product in double precision."""
    return total(zip_with(left, right, lambda a, b: a.cast("double") * b))


def norm(vector: Array) -> Column:
    """Compute the L2 norm in double precision."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning 0 for null operands or division by zero."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def cosine(left: Array, right: Array, norms: Column | None = None) -> Column:
    """Compute cosine similarity, or 0 for a null or zero vector. `norms` is the product of the L2 norms, if known."""
    return safe_divide(
        dot(left, right), norm(left) * norm(right) if norms is None else norms
    )


def unit(vector: Column) -> Column:
    """L2-normalise the vector, leaving a zero vector unchanged."""
    return let(
        vector,
        lambda v: let(
            norm(v), lambda l2_norm: transform(v, lambda x: safe_divide(x, l2_norm))
        ),
    )


def arg_max(numbers: Array) -> Column:
    """Return the zero-based index of the maximum value, using the first index on ties."""
    return (array_position(numbers, array_max(numbers)) - 1).cast("int")


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each Arrow list, or 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def unflatten(
    values: pa.Array, lengths: np.ndarray, null_mask: pa.Array | None = None
) -> pa.Array:
    """Split a flat array into lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values, mask=null_mask)


def vector_widths(vectors: pa.Array) -> np.ndarray:
    """Return the dimension of each Arrow vector (list or packed), or 0 for null."""
    if pa.types.is_list(vectors.type):
        return list_lengths(vectors)
    widths = np.zeros(len(vectors), np.int64)
    widths[_not_null_mask(vectors)] = _slice_packed_bytes(
        vectors, 0, _WIDTH_DTYPE.itemsize
    ).view(_WIDTH_DTYPE)
    return widths


def pack_vectors(matrix: np.ndarray) -> pa.Array:
    """Serialise matrix rows to binary, which Spark copies in bulk rather than element by element as with arrays.

    Each row is encoded as its width, a bitmap of the non-zero positions, and the non-zero values.
    """
    matrix = matrix.astype(_PACKED_DTYPE)
    width_bytes = np.array(matrix.shape[1], _WIDTH_DTYPE).tobytes()
    is_nonzero = matrix != 0
    rows = zip(np.packbits(is_nonzero, axis=1), matrix, is_nonzero)
    return pa.array(
        [
            width_bytes + bitmap.tobytes() + row[mask].tobytes()
            for bitmap, row, mask in rows
        ],
        pa.binary(),
    )


def _not_null_mask(vectors: pa.Array) -> np.ndarray:
    return vectors.is_valid().to_numpy(zero_copy_only=False)


def _slice_packed_bytes(
    vectors: pa.Array, start: int, stop: int | None = None
) -> np.ndarray:
    """Concatenate the byte range [start, stop) of every non-null packed vector."""
    non_null = vectors.drop_null()
    if not len(non_null):
        return np.zeros(0, np.uint8)
    slices = pc.binary_slice(
        non_null, start, stop or pc.max(pc.binary_length(non_null)).as_py()
    )
    return np.frombuffer(slices.buffers()[2], np.uint8, slices.total_values_length)


def _common_width(vectors: pa.Array, width: int | None) -> int:
    widths = vector_widths(vectors)
    width = widths.max(initial=0) if width is None else width
    if (widths[_not_null_mask(vectors)] != width).any():
        raise ValueError(f"Every vector must have {width} numbers.")
    return int(width)


@dataclass(frozen=True, eq=False)
class Entries:
    """A sparse matrix in coordinate (COO) format, with its non-zero entries in row-major order."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Array, width: int | None = None) -> "Entries":
        """Build a sparse matrix from Arrow vectors (list or packed). Null vectors become empty rows."""
        width = _common_width(vectors, width)
        if pa.types.is_list(vectors.type):
            flat_values = vectors.flatten().to_numpy(zero_copy_only=False)
            values = flat_values[flat_indices := np.flatnonzero(flat_values != 0)]
        else:
            header_size = _WIDTH_DTYPE.itemsize + (width + 7) // 8
            bitmaps = _slice_packed_bytes(vectors, 0, header_size).reshape(
                -1, header_size
            )[:, _WIDTH_DTYPE.itemsize :]
            flat_indices = np.flatnonzero(
                np.unpackbits(bitmaps, axis=1, count=width).view(bool)
            )
            values = _slice_packed_bytes(vectors, header_size).view(_PACKED_DTYPE)
        rows, columns = np.divmod(flat_indices, max(width, 1))
        return cls(
            (len(vectors), width),
            np.flatnonzero(_not_null_mask(vectors))[rows],
            columns,
            values.astype(float),
        )

    @cached_property
    def starts(self) -> np.ndarray:
        """CSR row pointers: the start offset of each row, followed by the end offset of the last row."""
        return np.searchsorted(self.rows, np.arange(self.shape[0] + 1))

    def with_values(self, values: np.ndarray) -> "Entries":
        """Return a copy with new values and the same sparsity pattern."""
        return replace(self, values=values)

    def unit(self) -> "Entries":
        """L2-normalise each row, leaving zero rows unchanged."""
        norms = np.sqrt(np.bincount(self.rows, self.values**2, self.shape[0]))
        return self.with_values(self.values / np.where(norms > 0, norms, 1)[self.rows])

    def take(self, rows: np.ndarray) -> "Entries":
        """Return the submatrix of the given rows."""
        row_nnz = self.starts[rows + 1] - self.starts[rows]
        row_ids = np.repeat(np.arange(len(rows)), row_nnz)
        indices = (self.starts[rows + 1] - row_nnz.cumsum())[row_ids] + np.arange(
            len(row_ids)
        )
        return Entries(
            (len(rows), self.shape[1]),
            row_ids,
            self.columns[indices],
            self.values[indices],
        )

    def to_matrix(self, dtype: type = np.float64) -> np.ndarray:
        """Convert to a dense matrix."""
        matrix = np.zeros(self.shape, dtype)
        matrix[self.rows, self.columns] = self.values
        return matrix


def to_matrix(
    vectors: pa.Array, width: int | None = None, dtype: type = np.float64
) -> np.ndarray:
    """Convert Arrow vectors (list or packed) to the rows of a dense matrix. Null vectors become zero rows."""
    if not pa.types.is_list(vectors.type):
        return Entries.of(vectors, width).to_matrix(dtype)
    not_null = _not_null_mask(vectors)
    width = _common_width(vectors, width)
    values = (
        vectors.flatten().to_numpy(zero_copy_only=False).reshape(not_null.sum(), width)
    )
    if not_null.all():
        return values.astype(dtype)
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[not_null] = values
    return matrix


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to Arrow lists."""
    return unflatten(pa.array(matrix.ravel()), np.full(len(matrix), matrix.shape[1]))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, leaving zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def argmax_with_score(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and value of each row's highest cosine similarity, using the first index on ties."""
    max_scores = scores.max(axis=1)
    return (scores >= max_scores[:, None] - _TIE_MARGIN).argmax(axis=1), max_scores


class NearestNeighbourIndex:
    """Brute-force nearest-neighbour search over unit target vectors, by cosine similarity."""

    def __init__(self, targets: np.ndarray):
        self._directions = targets

    @cached_property
    def _by_column(self) -> np.ndarray:
        return np.ascontiguousarray(self._directions.T, np.float32)

    def _rough_cosines(
        self, queries: Entries
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of row indices with their single-precision cosine similarities to all targets."""
        if (
            len(queries.values)
            > _GATHER_DENSITY_THRESHOLD * queries.shape[0] * queries.shape[1]
        ):
            rows, matrix = np.arange(queries.shape[0]), queries.to_matrix(np.float32)
            yield from (
                (rows[chunk], matrix[chunk] @ self._by_column)
                for chunk in chunk_slices(len(rows))
            )
            return
        row_nnz = np.diff(queries.starts)
        num_targets = len(self._directions)
        for nnz in np.flatnonzero(np.bincount(row_nnz)):
            bucket_rows = np.flatnonzero(row_nnz == nnz)
            for rows in (
                bucket_rows[chunk] for chunk in chunk_slices(len(bucket_rows))
            ):
                indices = queries.starts[rows, None] + np.arange(nnz)
                values = queries.values[indices].astype(np.float32)[:, None]
                columns = queries.columns[indices]
                scores = np.empty((len(rows), 1, num_targets), np.float32)
                for batch in chunk_slices(
                    len(rows), max(1, _GATHER_BATCH_SIZE // (max(nnz, 1) * num_targets))
                ):
                    np.matmul(
                        values[batch],
                        self._by_column.take(columns[batch], axis=0),
                        out=scores[batch],
                    )
                yield rows, scores[:, 0]

    def nearest(self, vectors: Entries) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest target index and cosine similarity, or -1 for both if there are no targets.

        Targets are selected in single precision. Near ties are rescored in double precision and resolved by
        `argmax_with_score`.
        """
        queries = vectors.unit()
        num_rows = vectors.shape[0]
        if not len(self._directions):
            return np.full(num_rows, -1), np.full(num_rows, -1.0)
        indices = np.zeros(num_rows, np.int64)
        runner_up_scores = np.zeros(num_rows)
        for rows, scores in self._rough_cosines(queries):
            indices[rows] = scores.argmax(axis=1)
            scores[np.arange(len(rows)), indices[rows]] = -np.inf
            runner_up_scores[rows] = scores.max(axis=1)
        products = (
            queries.values * self._directions[indices[queries.rows], queries.columns]
        )
        best_scores = np.bincount(queries.rows, products, num_rows).astype(float)
        ambiguous_rows = np.flatnonzero(
            ~(runner_up_scores < best_scores - APPROX_MARGIN)
        )
        for rows in (
            ambiguous_rows[chunk] for chunk in chunk_slices(len(ambiguous_rows))
        ):
            indices[rows], best_scores[rows] = argmax_with_score(
                queries.take(rows).to_matrix() @ self._directions.T
            )
        return indices, best_scores


def scatter_add_rows(target: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Add `rows` to `target` in place at the given row indices, which may repeat. `target` must be contiguous."""
    flat_indices = indices[:, None] * target.shape[1] + np.arange(target.shape[1])
    np.add.at(target.reshape(-1), flat_indices.ravel(), rows.ravel())


def chunk_slices(num_rows: int, chunk_size: int = ROWS_PER_CHUNK) -> list[slice]:
    """Return slices that split `num_rows` rows into chunks of at most `chunk_size`."""
    return [
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    ]


def vector_chunk_slices(vectors: pa.Array) -> list[slice]:
    """Return slices that chunk Arrow vectors for processing as `Entries`. Smaller vectors get more rows per chunk."""
    return chunk_slices(
        len(vectors),
        max(ROWS_PER_CHUNK, len(vectors) * _BYTES_PER_CHUNK // max(vectors.nbytes, 1)),
    )
