"""Read and write CSV with headers, preserving quotes, line breaks and whitespace. Nested types are encoded as JSON."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, to_json, when
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

# Common null representations in spreadsheet and dataframe tools.
NULL_VALUES = ("", "None", "nan", "NaN", "NA", "N/A", "NULL", "null")

# Embedded quotes are escaped by doubling, and backslashes are treated literally.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Use a Unicode noncharacter as the null marker so that the reader distinguishes a quoted "" from an empty field.
_NULL_MARKER = "\uffff"


def _is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, (ArrayType, MapType, StructType))


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` to a new folder of UTF-8 CSV files, each with a header."""
    columns = [
        to_json(f.name).alias(f.name) if _is_nested(f) else col(f.name)
        for f in df.schema
    ]
    writer = df.select(columns).write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    )
    writer.csv(path, lineSep="\n")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    missing: Sequence[str] = NULL_VALUES,
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV whose header matches `schema`, converting string values listed in `missing` to null.

    If `line_end` is omitted, it is inferred from the first header line. Spark's auto-detection would rewrite
    line breaks inside fields.
    """
    if line_end is None:
        header = spark.read.text(path, lineSep="\n").first()
        line_end = "\r\n" if header and header.value.endswith("\r") else "\n"
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    csv_schema = StructType(
        [
            StructField(f.name, StringType() if _is_nested(f) else f.dataType)
            for f in target_schema
        ]
    )
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(
        path,
        csv_schema,
        multiLine=True,
        lineSep=line_end,
        nullValue=_NULL_MARKER,
        enforceSchema=False,
        mode="FAILFAST",
    )

    def decode_column(field: StructField) -> Column:
        column = col(field.name)
        if _is_nested(field):
            return from_json(column, field.dataType)
        if missing and isinstance(field.dataType, StringType):
            return when(~column.isin(*missing), column)
        return column

    return raw_df.select(
        [decode_column(field).alias(field.name) for field in target_schema]
    )


def save_csv(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as CSV and read it back with all values preserved."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema, missing=(), line_end="\n")
