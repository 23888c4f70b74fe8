"""Data quality profiling: null counts, duplicates and value frequencies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnull,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from ticketloom.functions.dates import month_label
from ticketloom.functions.text import has_text, or_default, strip


def count_nulls(df: DataFrame) -> DataFrame:
    """Return each column's null count and the total row count, in a single scan."""
    total = count("*").alias("total")
    profiles = [
        struct(
            lit(name).alias("column_name"), count_if(isnull(name)).alias("nulls"), total
        )
        for name in df.columns
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def filter_either_null(df: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Return the rows where either column is null, with `missing` set to that column's name or 'both'."""
    first_is_null = isnull(first_col)
    second_is_null = isnull(second_col)
    missing = (
        when(first_is_null & second_is_null, "both")
        .when(first_is_null, first_col)
        .otherwise(second_col)
    )
    return df.filter(first_is_null | second_is_null).withColumn("missing", missing)


def value_counts(tickets: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the tickets for each non-null `value` of each `field` in `columns`."""
    values = tickets.unpivot([], list(columns), "field", "value").dropna()
    return values.groupBy("field", "value").agg(count("*").alias("tickets"))


def find_duplicate_descriptions(tickets: DataFrame, min_tickets: int = 2) -> DataFrame:
    """Return exact duplicate descriptions, each with its ticket count, first ticket and share of all tickets."""
    total_tickets = tickets.agg(count("*")).scalar()
    by_description = (
        tickets.dropna(subset="description")
        .groupBy("description")
        .agg(
            count("*").alias("tickets"),
            F.min("ticket_id").alias("first_ticket_id"),
            min_by("category", "ticket_id").alias("first_category"),
        )
    )
    return by_description.filter(col("tickets") >= min_tickets).withColumn(
        "share", col("tickets") / total_tickets
    )


def count_description(tickets: DataFrame, description: str) -> DataFrame:
    """Return the count and share of tickets that exactly match `description`."""
    match_count = count_if(col("description") == description)
    return tickets.agg(
        match_count.alias("tickets"), try_divide(match_count, count("*")).alias("share")
    )


def estimate_distinct_descriptions(
    tickets: DataFrame, register_bits: int = 14
) -> DataFrame:
    """Return ticket counts and approximate distinct description counts per month, plus 'undated' and 'all'.

    Only HyperLogLog sketches are shuffled, and 'all' is their union. 14 bits give a relative error of about 0.8%.
    """
    by_month = (
        tickets.filter(has_text("description"))
        .groupBy(or_default(month_label("created"), "undated").alias("month"))
        .agg(
            count("*").alias("tickets"),
            hll_sketch_agg(strip("description"), register_bits).alias("sketch"),
        )
    )
    sketch = hll_union_agg("sketch")
    # Union the sketch with itself: an unmerged sketch's estimate depends on input order, a merged one's does not.
    estimate = hll_sketch_estimate(hll_union(sketch, sketch))
    return (
        by_month.withColumn("period", explode(array("month", lit("all"))))
        .groupBy("period")
        .agg(F.sum("tickets").alias("tickets"), estimate.alias("distinct_estimate"))
    )
