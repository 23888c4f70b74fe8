"""Cumulative aggregates per conversation that avoid shuffling a long conversation to a single task."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    collect_list,
    count,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from ticketloom.scaling.lookups import join_lookup
from ticketloom.scaling.sizing import is_broadcastable, materialize_unless_small
from ticketloom.scaling.storage import materialize

# Applies a window spec to an aggregate, or returns it unchanged for use in a `groupBy`.
ApplyWindow = Callable[[Column], Column]

# Aggregates ordered values. Must ignore nulls and be associative, so that partial results can be re-aggregated.
WindowAggregate = Callable[[Column, Column, ApplyWindow], Column]


def earliest(value: Column, order: Column, over: ApplyWindow) -> Column:
    """Return the first non-null value by `order`."""
    return over(min_by(value, when(value.isNotNull(), order)))


def latest(value: Column, order: Column, over: ApplyWindow) -> Column:
    """Return the last non-null value by `order`."""
    return over(max_by(value, when(value.isNotNull(), order)))


def highest(value: Column, order: Column, over: ApplyWindow) -> Column:
    """Return the maximum value."""
    return over(F.max(value))


def summed(value: Column, order: Column, over: ApplyWindow) -> Column:
    """Return the sum of the values."""
    return over(F.sum(value))


def as_lines(value: Column, order: Column, over: ApplyWindow) -> Column:
    """Concatenate the non-empty values by `order`, separated by newlines."""
    entry = when(value != "", struct(order.alias("order"), value.alias("line")))
    return array_join(sort_array(over(collect_list(entry)))["line"], "\n")


def _apply_window_aggregates(
    df: DataFrame,
    partition_cols: list[str],
    order: str,
    aggregates: Mapping[str, WindowAggregate],
    inclusive: bool,
) -> DataFrame:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, inclusive - 1)
    )

    def apply_window(agg_expr: Column) -> Column:
        return agg_expr.over(window)

    return df.withColumns(
        {
            name: agg_fn(col(name), col(order), apply_window)
            for name, agg_fn in aggregates.items()
        }
    )


def cumulative_aggregate_in_blocks(
    df: DataFrame,
    key: str,
    order: str,
    aggregates: Mapping[str, WindowAggregate],
    block_size: int,
    inclusive: bool = True,
) -> DataFrame:
    """Replace each column in `aggregates` with its cumulative aggregate per `key`, including the current row if `inclusive`.

    `key` must be non-null, and `order` must be an integer that is unique per key. Each key's rows are split into blocks
    covering `block_size` values of `order`. Blocks are aggregated in parallel, each seeded with a prefix row that aggregates
    all preceding blocks. The prefix rows are cumulative aggregates of the block totals, so they are computed recursively.
    """
    if block_size < 2:
        raise ValueError("A block must span two places or more.")
    blocks_df = df.withColumn("_block", call_function("div", order, lit(block_size)))
    is_multi_block = (F.min("_block") < F.max("_block")).alias("_is_cut")
    multi_block_keys_df = materialize(
        blocks_df.groupBy(key)
        .agg(is_multi_block, count("*").alias("_rows"))
        .filter("_is_cut")
    )
    if multi_block_keys_df.isEmpty():
        return _apply_window_aggregates(df, [key], order, aggregates, inclusive)

    agg_exprs = [
        agg_fn(col(name), col(order), lambda agg_expr: agg_expr).alias(name)
        for name, agg_fn in aggregates.items()
    ]
    block_totals_df = (
        join_lookup(blocks_df, multi_block_keys_df, [key], "inner", "_rows")
        .groupBy(key, "_block")
        .agg(*agg_exprs)
    )
    prefix_totals_df = cumulative_aggregate_in_blocks(
        materialize(block_totals_df.toDF(key, order, *aggregates)),
        key,
        order,
        aggregates,
        block_size,
        False,
    )
    prefix_rows_df = prefix_totals_df.withColumnRenamed(order, "_block").withColumn(
        "_place", (col("_block") - 1) * block_size
    )
    seeded_df = blocks_df.withColumn("_place", col(order)).unionByName(
        prefix_rows_df, allowMissingColumns=True
    )
    aggregated_df = _apply_window_aggregates(
        seeded_df, [key, "_block"], "_place", aggregates, inclusive
    )
    return aggregated_df.filter(col("_place").eqNullSafe(col(order))).select(df.columns)


def cumulative_aggregate(
    df: DataFrame,
    key: str,
    order: str,
    aggregates: Mapping[str, WindowAggregate],
    block_size: int = 4096,
    inclusive: bool = True,
) -> DataFrame:
    """Compute the same result as `cumulative_aggregate_in_blocks`, using a single window if the input is small."""
    df = materialize_unless_small(df)
    if is_broadcastable(df):
        return _apply_window_aggregates(df, [key], order, aggregates, inclusive)
    return cumulative_aggregate_in_blocks(
        df, key, order, aggregates, block_size, inclusive
    )
