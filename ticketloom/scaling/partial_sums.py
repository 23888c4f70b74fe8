"""Distributed aggregation for iterative model fitting: compute partial sums per partition, then merge them."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ticketloom.functions.vectors import ROWS_PER_CHUNK, chunk_slices

MAX_FETCHED_BYTES = 16 * 2**20

_SLICE_LENGTH = 4096
_SLICE_SCHEMA = "start bigint, size bigint, sums binary"


def _serialize_slices(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Serialize slices with zstd. Partial sums are mostly zeros and round numbers, so they compress well."""
    compressed = pa.array(
        [pa.compress(values, "zstd", asbytes=True) for values in slices.values()],
        pa.binary(),
    )
    sizes = pa.array([values.nbytes for values in slices.values()], pa.int64())
    return pa.record_batch(
        {"start": pa.array(list(slices), pa.int64()), "size": sizes, "sums": compressed}
    )


def _sum_slices(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    slices: dict[int, np.ndarray] = {}
    for batch in batches:
        for start, size, compressed in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            slices[start] = slices.get(start, 0) + np.frombuffer(
                pa.decompress(compressed, size, "zstd")
            )
    return slices


class PartialSums:
    """Runs aggregation passes over a materialized DataFrame. Tasks emit only model-sized arrays."""

    def __init__(self, rows: DataFrame, max_fetched_bytes: int = MAX_FETCHED_BYTES):
        self._rows = rows
        self._tasks = rows.rdd.getNumPartitions()
        self._max_fetched_bytes = max_fetched_bytes

    def run(
        self,
        shape: tuple[int, ...],
        accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
        rows: int = ROWS_PER_CHUNK,
    ) -> np.ndarray:
        """Apply `accumulate(sums, batch)` to batches of up to `rows` rows and return the total across partitions.

        Each partition updates its own zero-initialized array in place. If the partial sums are too large to
        collect to the driver, they are first merged by slice on the executors.
        """

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(shape)
            for batch in batches:
                for chunk in chunk_slices(len(batch), rows):
                    accumulate(sums, batch[chunk])
            flat_sums = sums.ravel()
            slices = {
                offset: flat_sums[offset : offset + _SLICE_LENGTH]
                for offset in range(0, flat_sums.size, _SLICE_LENGTH)
            }
            yield _serialize_slices(
                {start: values for start, values in slices.items() if values.any()}
            )

        def merge_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _serialize_slices(_sum_slices(batches))

        total = np.zeros(math.prod(shape))
        partials_df = self._rows.mapInArrow(sum_partition, _SLICE_SCHEMA)
        if self._tasks * total.nbytes > self._max_fetched_bytes:
            partials_df = partials_df.repartition("start").mapInArrow(
                merge_partials, _SLICE_SCHEMA
            )
        for start, sums in _sum_slices(partials_df.toArrow().to_batches()).items():
            total[start : start + len(sums)] = sums
        return total.reshape(shape)
