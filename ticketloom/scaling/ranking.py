"""Deduplication, top-k and row numbering that avoid shuffling a large group to a single task."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    max_by,
    min_by,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from ticketloom.scaling.sizing import is_broadcastable, materialize_unless_small
from ticketloom.scaling.storage import materialize


def first_per_key(df: DataFrame, keys: list[str], order_by: Column | str) -> DataFrame:
    """Return the row with the lowest `order_by` per key. Partial aggregation deduplicates before the shuffle."""
    return _deduplicate_by_key(df, keys, lambda row: min_by(row, order_by))


def last_per_key(df: DataFrame, keys: list[str], order_by: Column | str) -> DataFrame:
    """Return the row with the highest `order_by` per key. Partial aggregation deduplicates before the shuffle."""
    return _deduplicate_by_key(df, keys, lambda row: max_by(row, order_by))


def _deduplicate_by_key(
    df: DataFrame, keys: list[str], agg_fn: Callable[[Column], Column]
) -> DataFrame:
    non_key_struct = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(keys)
        .agg(agg_fn(non_key_struct).alias("_row"))
        .select(*keys, "_row.*")
        .select(df.columns)
    )


def top_k_per_group(
    df: DataFrame, keys: list[str], order_by: list[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group with a one-based `rank` column.

    Spark limits each partition to `k` rows per group before the shuffle, provided `k` does not exceed
    `spark.sql.optimizer.windowGroupLimitThreshold` (1,000 by default).
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def top_k_overall(df: DataFrame, order_by: list[Column], k: int) -> DataFrame:
    """Return the first `k` rows by ascending `order_by` with a one-based `rank`. Negate a numeric key to sort descending."""
    sort_key = struct(
        *(key.alias(f"key_{index}") for index, key in enumerate(order_by))
    )
    top_k_df = (
        df.orderBy(*order_by)
        .limit(k)
        .select(struct(sort_key, struct("*").alias("row")).alias("e"))
    )
    ranked_df = top_k_df.agg(sort_array(collect_list("e"))["row"].alias("rows")).select(
        posexplode("rows")
    )
    return ranked_df.select((col("pos") + 1).alias("rank"), "col.*")


def collect_in_rank_order(value: Column | str) -> Column:
    """Aggregate the values of a `top_k_per_group` result into an array ordered by rank."""
    entry = struct(
        "rank", (col(value) if isinstance(value, str) else value).alias("value")
    )
    return sort_array(collect_list(entry))["value"]


def add_group_index(
    df: DataFrame, keys: list[str], order_by: list[str], output_col: str
) -> DataFrame:
    """Add a consecutive zero-based row index within each group, ordered by `order_by`.

    Large or ungrouped inputs are range-partitioned. Each partition is numbered independently and offset
    by the group's row count in the preceding partitions.
    """
    df = materialize_unless_small(df)
    if keys and is_broadcastable(df):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn(output_col, row_number.cast("bigint") - 1)

    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    cumulative_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("_range"))
    counts_df = partitioned_df.groupBy(*keys, "_range").count()
    offsets_df = counts_df.select(
        *keys, "_range", (cumulative_count - col("count")).alias("_start")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*keys, "_range").orderBy(*order_by)
    )
    indexed_df = partitioned_df.join(offsets_df, [*keys, "_range"]).withColumn(
        output_col, col("_start") + row_number - 1
    )
    return indexed_df.select(*df.columns, output_col)
