"""Word frequency counts for tickets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, expr, inline, lower, translate

from ticketloom.functions.text import split_words
from ticketloom.scaling.ranking import top_k_overall

# Words that appear in nearly every summary and carry no information about the issue.
SUMMARY_STOP_WORDS = (
    "customer the a to of and is for in on with this that an i we you your hi thank please their wants "
    "about from if they due"
).split()


def top_words(
    df: DataFrame, words: Column, k: int, stop_words: Sequence[str] = ()
) -> DataFrame:
    """Rank the `k` most frequent elements of the array column `words`, breaking ties in code point order."""
    tokens = df.select(explode(words).alias("word")).filter(
        ~col("word").isin(list(stop_words))
    )
    counts = tokens.groupBy("word").agg(count("*").alias("occurrences"))
    return top_k_overall(counts, [-col("occurrences"), col("word")], k)


def top_summary_words(
    df: DataFrame, k: int = 30, stop_words: Sequence[str] = SUMMARY_STOP_WORDS
) -> DataFrame:
    """Return the `k` most frequent words in `summary`, ignoring case, full stops and commas."""
    return top_words(
        df, split_words(translate(lower("summary"), ".,", "")), k, stop_words
    )


def find_heavy_hitters(
    df: DataFrame, words: Column, group_col: str, min_share: float = 0.01
) -> DataFrame:
    """Return the words that make up at least `min_share` of each group's `total`, with a count `estimate`.

    Uses a fixed-size frequent-items sketch instead of counting the full vocabulary. Its error is below a tenth of
    `min_share`, so a threshold of 0.75 * `min_share` gives no false negatives and no words below half of `min_share`.
    """
    k = int(2 / min_share)
    max_items_tracked = int(40 / min_share)
    sketches = (
        df.select(group_col, explode(words).alias("word"))
        .groupBy(group_col)
        .agg(
            count("*").alias("total"),
            expr(f"approx_top_k(word, {k}, {max_items_tracked})").alias("top"),
        )
    )
    estimates = sketches.select(
        group_col, inline("top").alias("word", "estimate"), "total"
    )
    return estimates.filter(col("estimate") >= 0.75 * min_share * col("total"))
