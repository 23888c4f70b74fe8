"""Tables for a topic viewer (Sievert and Shirley 2014): word relevance, word saliency and inter-topic distances.

All are computed from rows of `topic`, `word` and `occurrences`, which may be observed or expected counts.
Any additional column, such as `category`, is a grouping key that identifies separate models viewed side by side.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from ticketloom.functions.text import letter_tokens
from ticketloom.functions.vectors import chunk_slices
from ticketloom.operators.topic_terms import RANKING_DECIMALS
from ticketloom.scaling.lookups import join_lookup
from ticketloom.scaling.ranking import top_k_overall, top_k_per_group
from ticketloom.scaling.storage import materialize

TOPICS_PER_BLOCK = 256
TOPIC_WORD_ROWS_PER_TASK = 500_000


def count_topic_words(tickets: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count description words per non-negative topic, excluding stop words, and materialize the result for reuse."""
    tokens = tickets.filter(col("topic") >= 0).select(
        "topic", explode(letter_tokens("description")).alias("word")
    )
    counts = tokens.groupBy("topic", "word").agg(count("*").alias("occurrences"))
    return materialize(
        counts.join(stop_words.select(col("token").alias("word")), "word", "left_anti")
    )


def _model_keys(counts: DataFrame) -> list[str]:
    return [
        name for name in counts.columns if name not in ("topic", "word", "occurrences")
    ]


def _with_total(
    df: DataFrame, counts: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    total = F.sum("occurrences").alias(output_col)
    if keys:
        return join_lookup(df, counts.groupBy(keys).agg(total), keys)
    return df.withColumn(output_col, counts.agg(total).scalar())


def _with_marginal_totals(counts: DataFrame) -> DataFrame:
    """Add the occurrence totals `in_topic`, `of_word` and `overall`. Expects one row per word and topic."""
    model_keys = _model_keys(counts)
    with_totals = _with_total(counts, counts, [*model_keys, "topic"], "in_topic")
    with_totals = _with_total(with_totals, counts, model_keys, "overall")
    return with_totals.withColumn(
        "of_word", F.sum("occurrences").over(Window.partitionBy(*model_keys, "word"))
    )


def _column_ratio(numerator: str, denominator: str) -> Column:
    return col(numerator) / col(denominator)


def relevant_words(counts: DataFrame, n: int = 30, balance: float = 0.6) -> DataFrame:
    """Return each topic's prevalence and `n` most relevant words. `balance` 1 ranks by probability and 0 by lift."""
    keys = [*_model_keys(counts), "topic"]
    probability = _column_ratio("occurrences", "in_topic")
    relevance = balance * log(probability) + (1 - balance) * log(
        probability / _column_ratio("of_word", "overall")
    )
    scored = _with_marginal_totals(counts).withColumns(
        {"relevance": relevance, "prevalence": _column_ratio("in_topic", "overall")}
    )
    ranked = top_k_per_group(
        scored, keys, [F.round("relevance", RANKING_DECIMALS).desc(), "word"], n
    )
    return ranked.select(*keys, "rank", "word", "relevance", "prevalence")


def salient_words(counts: DataFrame, n: int = 30) -> DataFrame:
    """Return the top `n` words by saliency, which combines frequency and distinctiveness (Chuang et al. 2012)."""
    model_keys = _model_keys(counts)
    lift = _column_ratio("occurrences", "of_word") / _column_ratio(
        "in_topic", "overall"
    )
    saliency = F.sum(_column_ratio("occurrences", "overall") * log(lift)).alias(
        "saliency"
    )
    scored = (
        _with_marginal_totals(counts)
        .groupBy(*model_keys, "word")
        .agg(F.sum("occurrences").alias("occurrences"), saliency)
    )
    order = [-F.round("saliency", RANKING_DECIMALS), col("word")]
    ranked = (
        top_k_per_group(scored, model_keys, order, n)
        if model_keys
        else top_k_overall(scored, order, n)
    )
    return ranked.select(*model_keys, "rank", "word", "occurrences", "saliency")


def _divergence_reductions(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the divergence reduction for each left-right topic pair, given word-by-topic probability matrices."""

    def one_sided_reduction(source: np.ndarray, target: np.ndarray) -> np.ndarray:
        return np.array(
            [p[p > 0] @ np.log1p(target[p > 0] / p[p > 0, None]) / 2 for p in source.T]
        )

    return one_sided_reduction(left, right) + one_sided_reduction(right, left).T


def divergences(
    counts: DataFrame,
    topics_per_block: int = TOPICS_PER_BLOCK,
    uses_per_task: int = TOPIC_WORD_ROWS_PER_TASK,
) -> DataFrame:
    """Compute the pairwise Jensen-Shannon divergence between the word distributions of each model's topics.

    The divergence is ln 2 minus a reduction for each shared word. Each task processes two topic blocks and a
    vocabulary slice, and emits one partial sum per pair. This avoids a row per word and pair, so it scales to
    any number of topics.
    """
    model_keys = _model_keys(counts)
    sizes = counts.groupBy(model_keys).agg(
        count_distinct("topic").alias("topics"), count("*").alias("uses")
    )
    max_topics, max_rows = sizes.agg(F.max("topics"), F.max("uses")).first()
    num_blocks = math.ceil((max_topics or 1) / topics_per_block)
    num_slices = math.ceil((max_rows or 1) / num_blocks / uses_per_task)

    def sum_reductions(tile: pa.Table) -> pa.Table:
        topics, first_rows, topic_indices = np.unique(
            tile["topic"].to_numpy(), return_index=True, return_inverse=True
        )
        is_left, is_right = (
            tile["block"].to_numpy()[first_rows] == tile[side][0].as_py()
            for side in ("left", "right")
        )
        word_ids = (
            tile["word"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )
        reductions = np.zeros((is_left.sum(), is_right.sum()))
        for chunk in chunk_slices(word_ids.max() + 1 if reductions.size else 0, 4096):
            chunk_rows = np.flatnonzero(
                (word_ids >= chunk.start) & (word_ids < chunk.stop)
            )
            probs = np.zeros((chunk.stop - chunk.start, len(topics)))
            probs[word_ids[chunk_rows] - chunk.start, topic_indices[chunk_rows]] = tile[
                "share"
            ].to_numpy()[chunk_rows]
            reductions += _divergence_reductions(probs[:, is_left], probs[:, is_right])
        left_indices, right_indices = np.nonzero(
            (topics[is_left, None] < topics[is_right]) | ~is_right[is_left, None]
        )
        pairs = np.sort(
            [topics[is_left][left_indices], topics[is_right][right_indices]], axis=0
        ).astype(np.int64)
        key_columns = (
            tile.select(model_keys).take(np.zeros(len(left_indices), int)).columns
        )
        return pa.table(
            [*key_columns, *pairs, reductions[left_indices, right_indices]],
            [*model_keys, "topic_a", "topic_b", "saved"],
        )

    word_probs = _with_total(counts, counts, [*model_keys, "topic"], "in_topic")
    word_probs = word_probs.select(
        *model_keys,
        "topic",
        "word",
        _column_ratio("occurrences", "in_topic").alias("share"),
    )
    # Add a null sentinel word to every topic so that pairs with no shared words are still emitted.
    with_sentinels = word_probs.union(
        counts.select(*model_keys, "topic", lit(None), lit(0.0)).distinct()
    )
    block = pmod(xxhash64("topic"), lit(num_blocks))
    other_block = explode(sequence(lit(0), lit(num_blocks - 1)))
    tile_keys = {
        "left": least("block", "partner"),
        "right": greatest("block", "partner"),
        "slice": pmod(xxhash64("word"), lit(num_slices)),
    }
    tiles = (
        with_sentinels.select("*", block.alias("block"), other_block.alias("partner"))
        .withColumns(tile_keys)
        .groupBy(*model_keys, *tile_keys)
    )
    pair_schema = StructType.fromDDL("topic_a bigint, topic_b bigint, saved double")
    partial_sums = tiles.applyInArrow(
        sum_reductions, StructType([*counts.select(model_keys).schema, *pair_schema])
    )
    divergence = greatest(math.log(2) - F.sum("saved"), lit(0.0))
    return partial_sums.groupBy(*model_keys, "topic_a", "topic_b").agg(
        divergence.alias("divergence")
    )
