"""Row-level expressions for token arrays. They run in near-linear time in the array length and need no shuffle."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

Array = Column | str


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Build a single typed array or map literal. `lit` would build it per element and leave an empty one untyped."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for all its uses in `body`.

    An expression inlined in a higher-order function's lambda is re-evaluated for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def coalesce_empty(items: Array) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(items, array())


def total(numbers: Array) -> Column:
    """Sum a numeric array in double precision."""
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def filter_by_parallel(
    items: Array, values: Array, predicate: Callable[[Column], Column]
) -> Column:
    """Keep the non-null items whose corresponding element in the parallel array `values` satisfies `predicate`."""
    return array_compact(
        zip_with(items, values, lambda item, value: when(predicate(value), item))
    )


def next_tokens(tokens: Array) -> Column:
    """Shift the array left by one, so that index i holds token i + 1."""
    return F.slice(tokens, 2, size(tokens))


def bigrams(tokens: Array) -> Column:
    """Return each pair of adjacent tokens, joined by a space."""
    return array_compact(
        zip_with(tokens, next_tokens(tokens), lambda a, b: concat(a, lit(" "), b))
    )


def merge_marked_bigrams(tokens: Array, merge_flags: Array) -> Column:
    """Merge flagged token pairs with '_', left to right and without overlap. Tokens must not contain whitespace.

    `merge_flags[i]` is true if token i may be merged with the next token.
    """
    delimited = zip_with(
        tokens,
        merge_flags,
        lambda token, flag: concat(token, when(flag, "\t").otherwise(" ")),
    )
    # A match consumes a tab (the merge flag), the next token and that token's delimiter, so merges cannot overlap.
    merged = regexp_replace(array_join(delimited, ""), r"\t([^\t ]*)[\t ]", "_$1 ")
    return array_remove(split(merged, " "), "")


def bag_of_words(tokens: Array) -> Column:
    """Return a struct of the distinct `terms` in code point order and their occurrence `counts`."""

    def run_length_encode(sorted_tokens: Column) -> Column:
        ends = transform(
            sorted_tokens,
            lambda t, i: when(~t.eqNullSafe(get(sorted_tokens, i + 1)), i + 1),
        )
        return let(
            array_compact(ends),
            lambda run_ends: build_term_counts(sorted_tokens, run_ends),
        )

    def build_term_counts(sorted_tokens: Column, ends: Column) -> Column:
        return struct(
            transform(ends, lambda end: get(sorted_tokens, end - 1)).alias("terms"),
            transform(
                ends, lambda end, i: end - coalesce(get(ends, i - 1), lit(0))
            ).alias("counts"),
        )

    return let(sort_array(tokens), run_length_encode)
