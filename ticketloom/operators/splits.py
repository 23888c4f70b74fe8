"""Deterministic train/test splits based on id hashes, independent of row order and partitioning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    conv,
    count_if,
    lit,
    md5,
    row_number,
    shiftright,
    struct,
    substring,
    try_divide,
    when,
    xxhash64,
)

from ticketloom.scaling.lookups import join_lookup
from ticketloom.scaling.storage import materialize

_BUCKET_BITS = 16


def _split_name(is_test: Column) -> Column:
    return when(is_test, "test").otherwise("train")


def holdout_split(
    id_col: str = "ticket_id", test_fraction: float = 0.2, seed: int = 42
) -> Column:
    """Return 'test' for about `test_fraction` of the ids, else 'train'. Assignments are stable as the table grows."""
    id_hash = md5(concat(lit(f"{seed}:"), col(id_col).cast("string")))
    return _split_name(
        conv(substring(id_hash, 1, 4), 16, 10).cast("int") < int(test_fraction * 16**4)
    )


def stratify(
    df: DataFrame,
    label_col: str,
    id_col: str = "ticket_id",
    test_fraction: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Add a stratified `split` column: 'test' for exactly `test_fraction` of each label's rows, to the nearest row.

    The rows with the lowest hashes form the test set. A 65,536-bucket histogram of the hashes locates each label's
    cutoff, so only the boundary bucket is sorted to find the first training row. Scans `df` three times.
    """
    sort_key = struct(
        xxhash64(id_col, lit(seed)).alias("hash"), col(id_col).alias("id")
    )
    hashed_df = df.select(
        label_col,
        sort_key.alias("draw"),
        shiftright(sort_key["hash"], 64 - _BUCKET_BITS).alias("bucket"),
    )

    label_window = Window.partitionBy(label_col)
    test_count = F.round(F.sum("count").over(label_window) * test_fraction)
    preceding_count = F.sum("count").over(label_window.orderBy("bucket")) - col("count")
    histogram_df = (
        hashed_df.groupBy(label_col, "bucket")
        .count()
        .withColumn("remaining", test_count - preceding_count)
    )
    boundary_buckets_df = histogram_df.filter(
        col("remaining").between(0, col("count") - 1)
    )

    rank_in_bucket = row_number().over(label_window.orderBy("draw")) - 1
    boundary_rows_df = join_lookup(
        hashed_df, boundary_buckets_df, [label_col, "bucket"], "inner"
    ).withColumn("place", rank_in_bucket)
    cutoffs_df = boundary_rows_df.filter(col("place") == col("remaining")).select(
        label_col, col("draw").alias("_cut")
    )
    split = _split_name(col("_cut").isNull() | (sort_key < col("_cut")))
    return join_lookup(df, materialize(cutoffs_df), [label_col]).select(
        *df.columns, split.alias("split")
    )


def with_class_weights(df: DataFrame, label_col: str) -> DataFrame:
    """Add a `class_weight` column that gives every label the same total weight in the training set."""
    class_counts_df = df.groupBy(label_col).agg(
        count_if(col("split") == "train").alias("size")
    )
    weights_df = class_counts_df.select(
        label_col,
        try_divide(class_counts_df.agg(avg("size")).scalar(), "size").alias(
            "class_weight"
        ),
    )
    return join_lookup(df, weights_df, [label_col]).select(*df.columns, "class_weight")
