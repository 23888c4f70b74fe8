"""Skew-resistant joins against lookup tables that have one row per key."""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    explode_outer,
    greatest,
    isnull,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType

from ticketloom.functions.arrays import filter_by_parallel
from ticketloom.functions.batches import batch_udf
from ticketloom.functions.vectors import list_lengths, unflatten
from ticketloom.scaling.sizing import (
    MAX_COLLECTED_ROWS,
    collect_bounded,
    estimate_size_bytes,
    is_broadcastable,
    materialize_unless_small,
)
from ticketloom.scaling.storage import materialize

ROWS_PER_SALT = 100_000
MAX_HOT_KEYS = 50_000
MAX_INLINED_WORDS = 2_000
MAX_BROADCAST_BYTES = 32 * 2**20

_MIN_USES_TO_BROADCAST = 10


def explode_non_null(
    rows: DataFrame, array_col: Column | str, alias: str, *keep: Column | str
) -> DataFrame:
    """Explode an array into one row per non-null element, retaining the `keep` columns.

    Avoids plain `explode`, for which Spark infers a size filter that evaluates the array expression a second time.
    """
    return rows.select(*keep, explode_outer(array_col).alias(alias)).filter(
        col(alias).isNotNull()
    )


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    how: str = "left",
    frequency: str | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table that has one row per key.

    A lookup table within Spark's broadcast threshold is broadcast, so `rows` is not shuffled. A larger
    one uses a salted join. If the lookup table has a column with each key's row count, pass its name
    as `frequency` to skip the aggregation that detects hot keys.
    """
    lookup_df = materialize_unless_small(lookup_df)
    if is_broadcastable(lookup_df) or rows.isStreaming:
        return rows.join(lookup_df, join_keys, how)
    return salted_join(rows, lookup_df, join_keys, how, frequency)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    how: str = "left",
    frequency: str | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run an inner or left shuffle join, salting each hot key in proportion to its row count.

    Only the lookup rows of hot keys are replicated. The hot key list is capped, so it is safe to broadcast.
    A key beyond the cap is joined unsalted, and accounts for less than 1 / `MAX_HOT_KEYS` of the rows.
    """
    key_counts_df = (
        lookup_df.select(*join_keys, col(frequency).alias("count"))
        if frequency
        else rows.groupBy(join_keys).count()
    )
    salt_counts_df = key_counts_df.select(
        *join_keys, ceil(col("count") / rows_per_salt).alias("_salts")
    ).filter("_salts > 1")
    hot_keys_df = broadcast(
        materialize(salt_counts_df.orderBy(desc("_salts")).limit(MAX_HOT_KEYS))
    )
    num_salts = coalesce("_salts", lit(1))
    # Derive the salt from a row hash so that a retried task sends each row to the same partition.
    # Rows with a null join key never match, so they can go to any partition.
    row_hash = xxhash64(*rows.columns)
    salt = when(greatest(lit(False), *map(isnull, join_keys)), row_hash).otherwise(
        pmod(row_hash, num_salts)
    )
    salted_df = rows.join(hot_keys_df, join_keys, "left").withColumn("_salt", salt)
    replicated_df = lookup_df.join(hot_keys_df, join_keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def lookup_array_items(
    rows: DataFrame,
    array_col: Column | str,
    lookup_df: DataFrame,
    output: str,
    row_id: str = "ticket_id",
    group: str | None = None,
) -> DataFrame:
    """Add an `output` array with the `lookup_df` value for each string in `array_col`, or null if unmatched.

    `lookup_df` has the columns `key`, `value` and, if given, `group`, which restricts matches to the row's
    own group. A small table is broadcast, avoiding a shuffle. For a larger one, only the hot keys are
    broadcast; the remaining items are joined and regrouped by `row_id`, which must be unique.
    """
    group_cols = [group] if group else []
    join_keys = [*group_cols, "key"]
    lookup_df = materialize_unless_small(
        lookup_df.select(*join_keys, "value").dropna(subset=join_keys)
    )
    entries = collect_bounded(lookup_df) if is_broadcastable(lookup_df) else None
    if entries is not None:
        lookup_udf = _build_lookup_udf(
            entries, lookup_df.schema["value"].dataType, group
        )
        return rows.withColumn(output, lookup_udf(array_col, *group_cols))

    with_items_df = materialize(
        rows.withColumn(
            "_items", col(array_col) if isinstance(array_col, str) else array_col
        )
    )
    return _lookup_in_large_table(with_items_df, lookup_df, output, row_id, group).drop(
        "_items"
    )


def _lookup_in_large_table(
    rows: DataFrame, lookup_df: DataFrame, output: str, row_id: str, group: str | None
) -> DataFrame:
    group_cols = [group] if group else []
    join_keys = [*group_cols, "key"]
    # Wrap values in a struct to distinguish a hot key with no match from a key that is not hot.
    hot_entries_df = (
        _find_hot_keys(rows, group_cols)
        .join(lookup_df, join_keys, "left")
        .withColumn("value", struct("value"))
    )
    lookup_udf = _build_lookup_udf(
        _collect_most_frequent(materialize(hot_entries_df)),
        hot_entries_df.schema["value"].dataType,
        group,
    )

    rare_items = zip_with(
        "_items", "_known", lambda item, hot_entry: when(hot_entry.isNull(), item)
    )
    with_hot_df = rows.withColumn("_known", lookup_udf("_items", *group_cols))
    rare_matches_df = with_hot_df.select(
        row_id, *group_cols, posexplode(rare_items).alias("place", "key")
    ).join(lookup_df, join_keys)
    rare_values_df = rare_matches_df.groupBy(row_id).agg(
        map_from_entries(collect_list(struct("place", "value"))).alias("_rare")
    )

    # Repeat the hot key lookup after the join to keep those values out of the shuffle.
    joined_df = rows.join(rare_values_df, row_id, "left").withColumn(
        "_known", lookup_udf("_items", *group_cols)
    )

    def resolve_value(hot_entry: Column, index: Column) -> Column:
        return when(hot_entry.isNull(), try_element_at("_rare", index)).otherwise(
            hot_entry["value"]
        )

    return joined_df.withColumn(output, transform("_known", resolve_value)).drop(
        "_known", "_rare"
    )


def _find_hot_keys(rows: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return keys that each exceed 1 / `MAX_COLLECTED_ROWS` of all items, which caps the result at that many rows."""
    key_counts_df = (
        rows.select(*group_cols, explode("_items").alias("key"))
        .dropna()
        .groupBy(*group_cols, "key")
        .count()
    )
    threshold = greatest(
        rows.agg(F.sum(size("_items"))).scalar() / MAX_COLLECTED_ROWS,
        lit(_MIN_USES_TO_BROADCAST),
    )
    return key_counts_df.filter(col("count") > threshold)


def _collect_most_frequent(entries_df: DataFrame) -> pa.Table:
    """Collect the materialized entries with the highest `count`, up to `MAX_BROADCAST_BYTES`."""
    size_bytes = estimate_size_bytes(entries_df)
    if size_bytes > MAX_BROADCAST_BYTES:
        entries_df = entries_df.orderBy(desc("count")).limit(
            entries_df.count() * MAX_BROADCAST_BYTES // size_bytes
        )
    return entries_df.toArrow()


def _build_lookup_udf(
    entries: pa.Table, value_type: DataType, group: str | None
) -> Callable[..., Column]:
    """Build a UDF over an array column (and optional group) that looks up each distinct item once per batch.

    PySpark broadcasts large closures automatically. Each task builds the key index lazily on its first batch.
    """
    keys = entries.select([group, "key"] if group else ["key"])
    values = entries["value"].combine_chunks()
    index_by_key: dict[tuple, int] = {}

    def as_tuples(columns: list[pa.Array]) -> Iterator[tuple]:
        return zip(*(column.to_pylist() for column in columns))

    @batch_udf(ArrayType(value_type))
    def lookup_udf(*columns: pa.Array) -> pa.Array:
        if not index_by_key:
            index_by_key.update(zip(as_tuples(keys.columns), count()))
        item_lists, *group_arrays = columns
        lengths = list_lengths(item_lists)
        items = item_lists.flatten()
        row_indices = np.repeat(np.arange(len(item_lists)), lengths)
        key_codes = _factorize(
            _factorize(items)
            + sum(_factorize(groups)[row_indices] << 32 for groups in group_arrays)
        )
        distinct_indices = np.empty(key_codes.max(initial=-1) + 1, np.int64)
        distinct_indices[key_codes] = np.arange(len(key_codes))
        distinct_keys = as_tuples(
            [
                *(
                    groups.take(row_indices[distinct_indices])
                    for groups in group_arrays
                ),
                items.take(distinct_indices),
            ]
        )
        value_indices = pa.array(map(index_by_key.get, distinct_keys), pa.int64())
        return unflatten(
            values.take(value_indices.take(key_codes)), lengths, item_lists.is_null()
        )

    return lookup_udf


def _factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as dense zero-based integer codes, with equal values sharing a code."""
    return (
        pa.array(values)
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
        .astype(np.int64)
    )


def remove_stop_words(
    rows: DataFrame,
    tokens: Column,
    stop_words_df: DataFrame,
    output: str,
    row_id: str = "ticket_id",
) -> DataFrame:
    """Add an `output` array of `tokens`, excluding the words in the `token` column of `stop_words_df`."""
    stop_words = collect_bounded(
        stop_words_df.select("token").dropna(), MAX_INLINED_WORDS
    )
    if stop_words is not None:
        return rows.withColumn(
            output, F.filter(tokens, lambda t: ~t.isin(stop_words["token"].to_pylist()))
        )
    lookup_df = stop_words_df.select(
        col("token").alias("key"), lit(True).alias("value")
    ).distinct()
    flagged_df = lookup_array_items(
        rows.withColumn(output, tokens), output, lookup_df, "_is_stop", row_id
    )
    return flagged_df.withColumn(
        output, filter_by_parallel(output, "_is_stop", isnull)
    ).drop("_is_stop")
