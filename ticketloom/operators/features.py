"""Feature engineering for classifiers: labelled texts, TF-IDF features and token ids."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    get,
    inline,
    isnotnull,
    lit,
    log,
    posexplode_outer,
    transform,
    zip_with,
)

from ticketloom.functions.arrays import typed_literal, filter_by_parallel
from ticketloom.functions.text import classifier_text, words
from ticketloom.functions.vectors import unit
from ticketloom.models.interfaces import Tokenizer
from ticketloom.operators.corpus import to_bag_of_words
from ticketloom.operators.inference import apply_model
from ticketloom.scaling.lookups import lookup_array_items
from ticketloom.scaling.sizing import collect_bounded

PADDING_ID = 0
UNKNOWN_ID = 1
MAX_LABELS = 1_000


def with_text(tickets: DataFrame) -> DataFrame:
    """Drop tickets with a null description or category, and add the classifier input column `text`."""
    return tickets.dropna(subset=["description", "category"]).withColumn(
        "text", classifier_text()
    )


def count_labels(df: DataFrame, label_col: str) -> dict[str, int]:
    """Return the row count for each non-null label, sorted by label. This order defines the label indices."""
    counts = collect_bounded(
        df.select(label_col).dropna().groupBy(label_col).count(), MAX_LABELS
    )
    if counts is None:
        raise ValueError(
            f"{label_col} has more than {MAX_LABELS} values, too many for a label."
        )
    return dict(sorted(zip(counts[label_col].to_pylist(), counts["count"].to_pylist())))


def encode_label(label_col: str, labels: Sequence[str]) -> Column:
    """Map a label name to its zero-based index in `labels`."""
    return (
        array_position(typed_literal(list(labels), "array<string>"), col(label_col)) - 1
    ).cast("int")


def decode_label(label_index: Column, labels: Sequence[str]) -> Column:
    """Map a label index back to its name in `labels`."""
    return get(typed_literal(list(labels), "array<string>"), label_index.cast("int"))


def _text_to_bag_of_words(df: DataFrame) -> DataFrame:
    return to_bag_of_words(df.withColumn("tokens", words("text", min_length=2)))


def learn_vocabulary(
    training: DataFrame,
    stop_words: DataFrame,
    max_terms: int = 5_000,
    size: int | None = None,
) -> DataFrame:
    """Return the most frequent terms in the training `text`, excluding stop words, with their smoothed `idf`.

    Pass the number of training rows as `size` to avoid an extra count.
    """
    tokenized = training.select(words("text", min_length=2).alias("all")).withColumn(
        "once", array_distinct("all")
    )
    # Prepend each text's distinct tokens to its full token list to get document and term frequencies in one pass.
    tokens = tokenized.select(
        F.size("once").alias("distinct"), concat("once", "all").alias("tokens")
    )
    exploded = tokens.select(
        "distinct", posexplode_outer("tokens").alias("place", "token")
    ).dropna(subset="token")
    is_occurrence = col("place") >= col("distinct")
    counts = exploded.groupBy("token").agg(
        count_if(is_occurrence).alias("uses"), count_if(~is_occurrence).alias("holders")
    )
    top_terms = (
        counts.join(stop_words, "token", "left_anti")
        .orderBy(desc("uses"), "token")
        .limit(max_terms)
    )
    idf = (
        log((1 + (size or training.agg(count("*")).scalar())) / (1 + col("holders")))
        + 1
    )
    return top_terms.select(col("token").alias("term"), idf.alias("idf"))


def term_weights(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return one row per input row and vocabulary `term` in its `text`, with the L2-normalized TF-IDF `weight`."""
    with_idfs = lookup_array_items(
        _text_to_bag_of_words(df), "terms", vocabulary.toDF("key", "value"), "idfs"
    )
    terms = filter_by_parallel("terms", "idfs", isnotnull).alias("term")
    weights = unit(
        array_compact(zip_with("counts", "idfs", lambda tf, idf: tf * idf))
    ).alias("weight")
    return with_idfs.select(*df.columns, inline(arrays_zip(terms, weights)))


def with_token_ids(
    df: DataFrame, tokenizer: DataFrame | Tokenizer, length: int = 64
) -> DataFrame:
    """Add `input_ids` and `attention_mask` for `text`, truncated or padded to the model's input `length`.

    `tokenizer` is either a lookup table of `token` and `token_no` or a model's own tokenizer. Padding to a
    fixed length rather than to the longest row in a batch keeps the result independent of partitioning.
    """
    if isinstance(tokenizer, DataFrame):
        token_lookup = tokenizer.select(
            col("token").alias("key"), col("token_no").alias("value")
        )
        tokenized = lookup_array_items(
            df, F.slice(words("text"), 1, length), token_lookup, "_ids"
        )
    else:
        tokenized = df.withColumn(
            "_ids", F.slice(apply_model(tokenizer, "text", "array<bigint>"), 1, length)
        )
    num_tokens = F.size("_ids")
    token_ids = transform("_ids", lambda token_id: coalesce(token_id, lit(UNKNOWN_ID)))
    columns = {
        "input_ids": concat(
            token_ids, array_repeat(lit(PADDING_ID).cast("bigint"), length - num_tokens)
        ),
        "attention_mask": concat(
            array_repeat(lit(1), num_tokens), array_repeat(lit(0), length - num_tokens)
        ),
    }
    return tokenized.withColumns(columns).drop("_ids")
