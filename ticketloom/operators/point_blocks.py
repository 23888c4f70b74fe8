"""Block storage for iterative fitting: points are deduplicated, decoded once and packed thousands per row."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ticketloom.functions.vectors import Entries, vector_chunk_slices
from ticketloom.scaling.partial_sums import PartialSums
from ticketloom.scaling.sizing import repartition_by_cores
from ticketloom.scaling.storage import materialize

# Updates the sums in place, given distinct vectors and the point count and total weight of each vector.
AccumulateFn = Callable[[np.ndarray, Entries, np.ndarray, np.ndarray], None]

_FIELD_DTYPES = {
    "sizes": "<i4",
    "columns": "<i4",
    "values": "<f4",
    "copies": "<f8",
    "weights": "<f8",
}


class PointBlocks:
    """Runs aggregation passes over the blocks created by `materialize_blocks`."""

    def __init__(self, blocks: DataFrame, width: int):
        self._passes = PartialSums(blocks)
        self._width = width

    def run(self, shape: tuple[int, ...], accumulate: AccumulateFn) -> np.ndarray:
        """Apply `accumulate` to every block, starting from a zero array of `shape`, and return the total."""
        width = self._width

        def accumulate_block(sums: np.ndarray, block: pa.RecordBatch) -> None:
            sizes, columns, values, *counts_and_weights = (
                np.frombuffer(block[name][0].as_py(), _FIELD_DTYPES[name])
                for name in _FIELD_DTYPES
            )
            rows = np.repeat(np.arange(len(sizes)), sizes)
            accumulate(
                sums,
                Entries(
                    (len(sizes), width),
                    rows,
                    columns.astype(np.int64),
                    values.astype(float),
                ),
                *counts_and_weights,
            )

        return self._passes.run(shape, accumulate_block, rows=1)


def materialize_blocks(
    points: DataFrame, decode: Callable[[pa.Array], Entries], width: int
) -> PointBlocks:
    """Materialize `embedding` and `weight` rows as blocks. Values from `decode` must fit float32 without loss."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[chunk]
            for batch in batches
            for chunk in vector_chunk_slices(batch["embedding"])
        ):
            vectors = decode(block["embedding"])
            fields = (
                np.diff(vectors.starts),
                vectors.columns,
                vectors.values,
                block["copies"],
                block["weight"],
            )
            serialized = [
                [np.asarray(field).astype(dtype).tobytes()]
                for field, dtype in zip(fields, _FIELD_DTYPES.values())
            ]
            yield pa.record_batch(serialized, list(_FIELD_DTYPES))

    distinct = points.groupBy("embedding").agg(
        count("*").alias("copies"), F.sum("weight").alias("weight")
    )
    blocks = repartition_by_cores(distinct, "embedding").mapInArrow(
        pack_blocks, ", ".join(f"{name} binary" for name in _FIELD_DTYPES)
    )
    return PointBlocks(materialize(blocks), width)
