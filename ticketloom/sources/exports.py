"""Read and parse raw help desk exports: JSON records whose keys vary from ticket to ticket."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, col, when

from ticketloom.functions.strict_json import (
    INVALID,
    sanitize_string,
    load_strict,
    parse_to_struct,
)
from ticketloom.functions.text import has_text
from ticketloom.scaling.ranking import add_group_index
from ticketloom.sources.json_arrays import read_elements

# Maps output column names to their JSON keys in the export.
EXPORT_KEYS = {
    "description": "Description",
    "cause": "Custom field (Cause of issue)",
    "category": "Custom field (Request Category)",
}
COMMENT_MARKER = "Comment"


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON array files into `export_records` rows, assigning IDs in order of file name and position.

    The incomplete tail of a truncated file becomes a malformed record, and the preceding records are kept.
    """
    indexed_df = add_group_index(
        read_elements(spark, path), [], ["file", "ordinal"], "record_id"
    )
    return indexed_df.select("record_id", col("file").alias("export_name"), "payload")


def parse_export(
    records_df: DataFrame,
    column_mapping: Mapping[str, str] = EXPORT_KEYS,
    comment_marker: str = COMMENT_MARKER,
) -> DataFrame:
    """Parse each record's `payload` into the columns in `column_mapping`, a `comments` array and a `status`.

    The status is 'malformed' unless the payload is exactly one JSON object (a bare NaN is parsed as null),
    'no_text' if the description is not a string, 'blank' if it contains only whitespace, and otherwise 'ok'.
    Comments are the string values of all keys that contain `comment_marker`, in payload order.
    """

    def parse_payload(payload: str | None) -> dict | None:
        record = INVALID if payload is None else load_strict(payload, nan_is_null=True)
        if not isinstance(record, dict):
            return None
        comments = [
            sanitize_string(value)
            for key, value in record.items()
            if comment_marker in key
        ]
        return {
            **{
                name: sanitize_string(record.get(key))
                for name, key in column_mapping.items()
            },
            "comments": comments,
        }

    schema = ", ".join(
        [*(f"{name} string" for name in column_mapping), "comments array<string>"]
    )
    record = col("_record")
    status = (
        when(record.isNull(), "malformed")
        .when(record["description"].isNull(), "no_text")
        .when(has_text(record["description"]), "ok")
        .otherwise("blank")
    )
    comments = array_compact(record["comments"])
    return (
        records_df.withColumn(
            "_record", parse_to_struct(parse_payload, schema, "payload")
        )
        .withColumns(
            {
                "status": status,
                **{name: record[name] for name in column_mapping},
                "comments": comments,
            }
        )
        .drop("_record")
    )
