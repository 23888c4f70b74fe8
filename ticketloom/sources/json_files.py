"""Read and write JSON records as JSON Lines or as one array per file, preserving null fields."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    lit,
    nullif,
    posexplode,
    raise_error,
    struct,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from ticketloom.functions.text import has_text
from ticketloom.scaling.sizing import estimate_size_bytes
from ticketloom.sources.json_arrays import read_elements

TIMESTAMP_FORMAT_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
TIMESTAMP_FORMAT_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"
MAX_WHOLE_FILE_BYTES = 128 * 2**20

_ARRAY_START_PATTERN = r"\A\s*\["


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read one record per line, failing on a record that does not match `schema`."""
    return spark.read.json(path, schema, mode="FAILFAST")


def save_json_lines(
    df: DataFrame, path: str, timestamp_format: str = TIMESTAMP_FORMAT_MICROS
) -> DataFrame:
    """Write one record per line to a new folder and return the stored table."""
    df.write.option("timestampNTZFormat", timestamp_format).json(
        path, ignoreNullFields=False
    )
    return read_json_lines(df.sparkSession, path, df.schema)


def write_json_arrays(
    df: DataFrame, path: str, order: str, columns: list[str] | None = None
) -> None:
    """Write files that each hold one JSON array of `columns`, sorted by `order`.

    A JSON array is not splittable, so each file holds exactly one Arrow batch. This bounds
    its row count and size without a shuffle.
    """

    def to_json_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = ",\n".join(batch["record"].to_pylist())
            yield pa.record_batch({"value": [f"[\n{records}\n]"]})

    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": TIMESTAMP_FORMAT_MICROS,
    }
    record = to_json(struct(*(columns or df.columns)), options).alias("record")
    arrays = (
        df.sortWithinPartitions(order)
        .select(record)
        .mapInArrow(to_json_arrays, "value string")
    )
    arrays.write.option("maxRecordsPerFile", 1).text(path)


def read_json_arrays(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_whole_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read JSON array files, adding each record's `file_label` and zero-based `ordinal` within its file.

    Files are parsed whole if none exceeds `max_whole_bytes`, and otherwise record by record.
    """
    record_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    files = spark.read.format("binaryFile").load(path)
    if (
        estimate_size_bytes(files) > max_whole_bytes
        and not files.filter(col("length") > max_whole_bytes).isEmpty()
    ):
        file_label = substring_index("file", "/", -1).alias("file_label")
        record = from_json(
            nullif("payload", lit("")), record_schema, {"mode": "FAILFAST"}
        )
        truncation_error = raise_error(concat("file", lit(" is cut off.")))
        elements = read_elements(spark, path).select(
            file_label, "ordinal", coalesce(record, truncation_error).alias("record")
        )
        return elements.select("file_label", "ordinal", "record.*")
    # Spark would parse the first record of a JSON Lines file as the whole array and silently drop the rest.
    not_array_error = raise_error(
        concat(col("_metadata.file_name"), lit(" does not hold a JSON array."))
    )
    content = when(col("value").rlike(_ARRAY_START_PATTERN), col("value")).otherwise(
        not_array_error
    )
    records = from_json(content, ArrayType(record_schema), {"mode": "FAILFAST"})
    return (
        spark.read.text(path, wholetext=True)
        .select(col("_metadata.file_name").alias("file_label"), posexplode(records))
        .select("file_label", col("pos").cast("bigint").alias("ordinal"), "col.*")
    )


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON Lines or JSON array files, detecting the format from the first non-blank line."""
    first_row = (
        spark.read.text(path)
        .filter(has_text("value"))
        .select(col("value").rlike(_ARRAY_START_PATTERN))
        .first()
    )
    if first_row and first_row[0]:
        return read_json_arrays(spark, path, schema).drop("file_label", "ordinal")
    return read_json_lines(spark, path, schema)
