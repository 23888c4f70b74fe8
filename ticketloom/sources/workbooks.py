"""Read a folder of spreadsheets as one table. Files are decoded in parallel by a pluggable decoder."""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

# Decodes a file's bytes into the rows of its first sheet, header first.
SheetDecoder = Callable[[bytes], Iterable[Sequence]]

_ROWS_PER_BATCH = 10_000


def decode_xlsx(content: bytes) -> Iterable[Sequence]:
    """Decode an Excel workbook. Requires the optional openpyxl package on the executors."""
    try:
        import openpyxl
    except ImportError as error:
        raise ImportError(
            "Reading .xlsx files needs openpyxl; install it or pass a decoder."
        ) from error
    workbook = openpyxl.load_workbook(
        io.BytesIO(content), read_only=True, data_only=True
    )
    return workbook.worksheets[0].iter_rows(values_only=True)


def _select_cells_by_header(
    sheet: Iterable[Sequence], column_names: list[str], file_name: str
) -> Iterator[list[str | None]]:
    """Yield the values of `column_names` as strings for each row below the header."""
    rows = iter(sheet)
    header = list(next(rows, column_names))
    missing_columns = [name for name in column_names if name not in header]
    if missing_columns:
        raise ValueError(f"{file_name} has no column {', '.join(missing_columns)}.")
    indices = [header.index(name) for name in column_names]
    for row in rows:
        yield [
            None if index >= len(row) or row[index] is None else str(row[index])
            for index in indices
        ]


def read_workbooks(
    spark: SparkSession, folder: str, schema: str, decoder: SheetDecoder = decode_xlsx
) -> DataFrame:
    """Read every file under `folder`, returning `path`, the zero-based row `ordinal`, and the schema's columns."""
    row_schema = StructType.fromDDL(schema)
    column_names = row_schema.names

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows = enumerate(
                    _select_cells_by_header(
                        decoder(content.as_py()), column_names, path
                    )
                )
                while chunk := list(islice(rows, _ROWS_PER_BATCH)):
                    ordinals, cells = zip(*chunk)
                    columns = [
                        [path] * len(chunk),
                        ordinals,
                        pa.array(cells, pa.list_(pa.string())),
                    ]
                    yield pa.record_batch(columns, ["path", "ordinal", "cells"])

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    rows = files.select("path", "content").mapInArrow(
        decode_partition, "path string, ordinal bigint, cells array<string>"
    )
    typed_columns = [
        col("cells")[index].cast(f.dataType).alias(f.name)
        for index, f in enumerate(row_schema)
    ]
    return rows.select("path", "ordinal", *typed_columns)
