"""Help desk workload reports for staffing and trend analysis."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ticketloom.functions.text import or_default, words
from ticketloom.operators import word_counts, workload
from ticketloom.operators.profiling import count_nulls
from ticketloom.scaling.storage import (
    resolve_output_folder,
    run_concurrently,
    save_table,
)
from ticketloom.sources.json_files import TIMESTAMP_FORMAT_SECONDS, save_json_lines
from ticketloom.sources.tables import read_repartitioned, read_table

__all__ = [
    "build_calendar_table",
    "workload_reports",
    "monthly_volume",
    "weekday_volume",
    "hourly_volume",
    "weekday_hour_matrix",
    "top_category_trend",
    "change_request_trend",
    "summary_word_frequency",
    "token_frequency",
    "approx_top_words",
]


def build_calendar_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join report tickets to their workbook timestamps, fill nulls and derive calendar columns.

    Writes `calendar.jsonl`, and `null_report.parquet` with per-column null counts before and after filling.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    tickets_df = read_table(spark, data_dir, "report_tickets")
    enriched_df = workload.calendar_table(
        tickets_df, read_table(spark, data_dir, "workbook_rows")
    )
    calendar_df = save_json_lines(
        enriched_df, f"{output_folder}/calendar.jsonl", TIMESTAMP_FORMAT_SECONDS
    )
    nulls_before_df = count_nulls(tickets_df).withColumn("stage", lit("before"))
    nulls_after_df = count_nulls(calendar_df).withColumn("stage", lit("after"))
    nulls_before_df.union(nulls_after_df).write.parquet(
        f"{output_folder}/null_report.parquet"
    )
    return calendar_df


def workload_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all seven reports from the raw inputs, write each as `<report>.parquet`, and return their union."""
    output_folder = resolve_output_folder(spark, output_dir)
    reports = workload.build_reports(
        *(
            read_table(spark, data_dir, name)
            for name in ("report_tickets", "workbook_rows")
        )
    )
    write_actions = [
        partial(save_table, df, f"{output_folder}/{name}.parquet")
        for name, df in reports.items()
    ]
    return workload.union_reports(
        dict(zip(reports, run_concurrently(spark, *write_actions)))
    )


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per month, to show growth and seasonal peaks."""
    return workload.count_by_month(read_table(spark, data_dir, "tickets"))


def weekday_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per day of the week, to show when the help desk is busiest."""
    return workload.count_by_weekday(read_table(spark, data_dir, "tickets"))


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per hour of the day, for staffing."""
    return workload.by_hour(read_table(spark, data_dir, "tickets"))


def weekday_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets by weekday and hour for the heat map."""
    return workload.count_by_weekday_and_hour(read_table(spark, data_dir, "tickets"))


def top_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly ticket volume of the five largest categories."""
    return workload.category_trend(read_table(spark, data_dir, "tickets"))


def change_request_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancellation and change requests per month."""
    return workload.flag_trend(
        read_table(spark, data_dir, "topic_tickets"), workload.is_change_request()
    )


def summary_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most frequent words in summaries, to surface issues that categories miss."""
    return word_counts.top_summary_words(
        read_table(spark, data_dir, "report_tickets").fillna(workload.REPORT_DEFAULTS)
    )


def token_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words in descriptions, as a basis for choosing priority keywords."""
    return word_counts.top_words(
        read_repartitioned(spark, data_dir, "tickets"), words("description"), k=100
    )


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each category's heavy hitters (at least 1% of its words) without counting the full vocabulary."""
    tickets_df = read_repartitioned(spark, data_dir, "tickets").withColumn(
        "category", or_default("category", "Unknown")
    )
    return word_counts.find_heavy_hitters(tickets_df, words("description"), "category")
