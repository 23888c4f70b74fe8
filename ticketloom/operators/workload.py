"""Workload reports on ticket volume over time and by request type.

The reports take tickets with a `created` timestamp. If `weight_col` is given, it holds the ticket count of each
row, so all reports can be computed from one small table of pre-aggregated hourly counts.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    format_string,
    inline,
    lit,
    map_from_arrays,
    posexplode,
    struct,
    transform,
    try_element_at,
    when,
)

from ticketloom.functions import dates
from ticketloom.functions.text import contains_any, or_default
from ticketloom.operators.word_counts import top_summary_words
from ticketloom.scaling.storage import materialize

# Fill values for nulls in the reports.
REPORT_DEFAULTS = {
    "summary": "No summary available",
    "cause": "Unknown",
    "category": "Uncategorized",
    "comments": "",
    "cluster_label": "Unlabeled",
}

# Keywords that mark a summary as a cancellation or change request.
CHANGE_WORDS = ("cancel", "reschedule", "change", "edit")


def calendar_table(report_tickets: DataFrame, workbook_rows: DataFrame) -> DataFrame:
    """Fill nulls in the report tickets, join the workbook timestamps on `row_no`, and add calendar columns."""
    timestamps = workbook_rows.select(
        "row_no", dates.parse_time(col("created")).alias("created")
    )
    joined = report_tickets.fillna(REPORT_DEFAULTS).join(timestamps, "row_no", "left")
    return joined.withColumns(dates.calendar_columns(col("created")))


def _select_dated_tickets(
    tickets: DataFrame, weight_col: str | None, *columns: Column | str
) -> DataFrame:
    """Select `columns` and a `tickets` count from the rows with a non-null `created` timestamp."""
    ticket_count = col(weight_col) if weight_col else lit(1)
    return tickets.filter(col("created").isNotNull()).select(
        *columns, ticket_count.cast("bigint").alias("tickets")
    )


def _sum_tickets_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("tickets").alias("tickets"))


def _aggregate_by_weekday(df: DataFrame, measure: Column) -> DataFrame:
    """Aggregate `measure` for all seven weekdays, including those missing from `weekday_no`."""
    all_weekdays = df.sparkSession.range(1, 8, numPartitions=1).select(
        col("id").cast("int").alias("weekday_no")
    )
    weekday_name = dates.weekday_name(col("weekday_no")).alias("weekday")
    return (
        df.unionByName(all_weekdays, allowMissingColumns=True)
        .groupBy("weekday_no")
        .agg(weekday_name, measure)
    )


def _month() -> Column:
    return dates.month_start("created").alias("month_start")


def _weekday() -> Column:
    return dates.weekday_number("created").alias("weekday_no")


def _hour() -> Column:
    return F.hour("created").alias("hour")


def count_by_month(tickets: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Count tickets per month, omitting months with no tickets."""
    return _sum_tickets_by(
        _select_dated_tickets(tickets, weight_col, _month()), "month_start"
    )


def by_hour(tickets: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Count tickets per hour of the day, omitting hours with no tickets."""
    return _sum_tickets_by(_select_dated_tickets(tickets, weight_col, _hour()), "hour")


def count_by_weekday(tickets: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Count tickets for all seven weekdays, with a null count for days with no tickets."""
    return _aggregate_by_weekday(
        _select_dated_tickets(tickets, weight_col, _weekday()),
        F.sum("tickets").alias("tickets"),
    )


def count_by_weekday_and_hour(
    tickets: DataFrame, weight_col: str | None = None, hours: Sequence[int] = range(24)
) -> DataFrame:
    """Return all seven weekdays, each with a zero-filled `by_hour` array of ticket counts for `hours`."""
    hourly_counts = _sum_tickets_by(
        _select_dated_tickets(tickets, weight_col, _weekday(), _hour()),
        "weekday_no",
        "hour",
    )
    counts_map = map_from_arrays(collect_list("hour"), collect_list("tickets"))
    counts_array = transform(
        lit(list(hours)), lambda hour: coalesce(try_element_at("counts", hour), lit(0))
    )
    return (
        _aggregate_by_weekday(hourly_counts, counts_map.alias("counts"))
        .withColumn("by_hour", counts_array)
        .drop("counts")
    )


def category_trend(
    tickets: DataFrame, weight_col: str | None = None, k: int = 5
) -> DataFrame:
    """Count monthly tickets for the `k` largest categories. Category size includes tickets without a timestamp."""
    category = or_default("category", REPORT_DEFAULTS["category"]).alias("category")
    monthly = tickets.groupBy(category, _month()).agg(
        F.sum(weight_col or lit(1)).alias("tickets")
    )
    per_category = monthly.groupBy("category").agg(
        F.sum("tickets").alias("size"),
        collect_list(struct("month_start", "tickets")).alias("months"),
    )
    top_categories = (
        per_category.orderBy(desc("size"), "category")
        .limit(k)
        .select("category", inline("months"))
    )
    return top_categories.dropna(subset="month_start").select(
        "month_start", "category", "tickets"
    )


def is_change_request(keywords: Sequence[str] = CHANGE_WORDS) -> Column:
    """Return whether `summary` contains a cancellation or change keyword."""
    return contains_any("summary", keywords)


def flag_trend(
    tickets: DataFrame, flag: Column, weight_col: str | None = None
) -> DataFrame:
    """Count total and `flagged` tickets per month."""
    flagged_count = F.sum(when(col("flag"), col("tickets")).otherwise(0)).alias(
        "flagged"
    )
    dated_tickets = _select_dated_tickets(
        tickets, weight_col, _month(), flag.alias("flag")
    )
    return dated_tickets.groupBy("month_start").agg(
        F.sum("tickets").alias("tickets"), flagged_count
    )


def build_reports(
    report_tickets: DataFrame, workbook_rows: DataFrame
) -> dict[str, DataFrame]:
    """Build the seven workload reports, keyed by name. Six share one hourly aggregate, so the join runs only once."""
    keys = (
        dates.truncate_to_hour("created").alias("created"),
        "category",
        is_change_request().alias("changes"),
    )
    hourly = materialize(
        calendar_table(report_tickets, workbook_rows).groupBy(*keys).count()
    )
    return {
        "monthly": count_by_month(hourly, "count"),
        "weekday": count_by_weekday(hourly, "count"),
        "hourly": by_hour(hourly, "count"),
        "heatmap": count_by_weekday_and_hour(hourly, "count"),
        "categories": category_trend(hourly, "count"),
        "changes": flag_trend(hourly, col("changes"), "count"),
        "words": top_summary_words(report_tickets.fillna(REPORT_DEFAULTS)),
    }


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the seven reports into one long-format table of `report`, `period`, `item` and the count `n`."""
    month = dates.month_label("month_start")
    hour = format_string("%02d", "hour")
    blank = lit("")
    heatmap_cells = reports["heatmap"].select(
        "weekday", posexplode("by_hour").alias("hour", "tickets")
    )
    projections = {
        "monthly": reports["monthly"].select(month, blank, "tickets"),
        "weekday": reports["weekday"].select(blank, "weekday", "tickets"),
        "hourly": reports["hourly"].select(hour, blank, "tickets"),
        "heatmap": heatmap_cells.select(hour, "weekday", "tickets"),
        "categories": reports["categories"].select(month, "category", "tickets"),
        "changes": reports["changes"].select(month, blank, "flagged"),
        "words": reports["words"].select(blank, "word", "occurrences"),
    }
    labelled_dfs = (df.select(lit(name), "*") for name, df in projections.items())
    return reduce(DataFrame.union, labelled_dfs).toDF("report", "period", "item", "n")
