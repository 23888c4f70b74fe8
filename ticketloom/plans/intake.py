"""Ticket ingestion jobs: raw export parsing, CSV and JSON round trips, and data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, when
from pyspark.sql.types import StructType

from ticketloom.functions.text import join_comments
from ticketloom.operators import profiling
from ticketloom.plans.desk import AUTOMATIC_NOTICE
from ticketloom.scaling.storage import (
    exists,
    materialize,
    resolve_output_folder,
    run_concurrently,
)
from ticketloom.sources.csv_files import read_csv, write_csv
from ticketloom.sources.exports import parse_export, read_export_files
from ticketloom.sources.json_files import read_json_arrays, write_json_arrays
from ticketloom.sources.schemas import SCHEMAS
from ticketloom.sources.tables import read_repartitioned, read_table

__all__ = [
    "ingest_ticket_export",
    "csv_round_trip",
    "json_array_round_trip",
    "null_profile",
    "incomplete_tickets",
    "distinct_categories_and_causes",
    "repeated_descriptions",
    "count_automatic_notices",
    "approx_distinct_descriptions",
]


def ingest_ticket_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw export and return each record with its status.

    Reads the JSON files in the `exports` folder if it exists, and the `export_records` table otherwise.
    Valid records are written to `tickets.parquet`, and invalid ones to `quarantine.parquet` with their raw payload.
    """
    folder = resolve_output_folder(spark, output_dir)
    exports_dir = f"{data_dir}/exports"
    raw_df = (
        read_export_files(spark, exports_dir)
        if exists(spark, exports_dir)
        else read_table(spark, data_dir, "export_records")
    )
    is_valid = col("status") == "ok"
    records_df = materialize(
        parse_export(raw_df).withColumn("payload", when(~is_valid, col("payload")))
    )
    valid_df = records_df.filter(is_valid).withColumnRenamed("record_id", "ticket_id")
    tickets_df = valid_df.to(StructType.fromDDL(SCHEMAS["tickets"]))
    quarantine_df = records_df.filter(~is_valid).select(
        "record_id", "export_name", "payload", "status"
    )
    run_concurrently(
        spark,
        lambda: tickets_df.write.parquet(f"{folder}/tickets.parquet"),
        lambda: quarantine_df.write.parquet(f"{folder}/quarantine.parquet"),
    )
    comments_col = when(col("status") != "malformed", join_comments("comments"))
    return records_df.withColumn("comments", comments_col).drop(
        "export_name", "payload"
    )


def csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the summaries to `summaries.csv` and read them back as the downstream stage will see them."""
    path = f"{resolve_output_folder(spark, output_dir)}/summaries.csv"
    summaries_df = read_table(spark, data_dir, "summaries")
    write_csv(summaries_df, path)
    return read_csv(spark, path, summaries_df.schema)


def json_array_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tickets as `tickets.json`, in the export's own form, and read them back with file and position."""
    path = f"{resolve_output_folder(spark, output_dir)}/tickets.json"
    tickets_df = read_repartitioned(spark, data_dir, "tickets")
    write_json_arrays(tickets_df, path, order="ticket_id")
    reloaded_df = read_json_arrays(spark, path, tickets_df.schema)
    # Strip the per-write UUID from Spark's part file names so that labels are deterministic across runs.
    file_label = regexp_replace(
        "file_label", r"^(part-\d+)-.*(-c\d+)\.txt$", "$1$2"
    ).alias("file_label")
    return reloaded_df.select(
        "ticket_id", file_label, "ordinal", *tickets_df.columns[1:]
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of the tickets table."""
    return profiling.count_nulls(read_table(spark, data_dir, "tickets"))


def incomplete_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets with a null description or category, so they can be fixed before scoring and training."""
    tickets_df = read_table(spark, data_dir, "tickets").select(
        "ticket_id", "description", "category"
    )
    return profiling.filter_either_null(tickets_df, "description", "category")


def distinct_categories_and_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets for each distinct category and cause. Spelling variants are counted as separate values."""
    return profiling.value_counts(
        read_table(spark, data_dir, "tickets"), ["category", "cause"]
    )


def repeated_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicate descriptions across tickets, to identify boilerplate."""
    return profiling.find_duplicate_descriptions(read_table(spark, data_dir, "tickets"))


def count_automatic_notices(
    spark: SparkSession, data_dir: str, notice: str = AUTOMATIC_NOTICE
) -> DataFrame:
    """Return the count and share of tickets whose description exactly matches the help desk's automatic notice."""
    return profiling.count_description(read_table(spark, data_dir, "tickets"), notice)


def approx_distinct_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct description count per month and overall, i.e. the model calls needed to summarise them."""
    return profiling.estimate_distinct_descriptions(
        read_table(spark, data_dir, "tickets")
    )
