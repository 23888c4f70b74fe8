"""Sample documents that resemble a target corpus, using importance resampling over hashed n-grams (Xie et al. 2023).

The first pass counts n-grams into a fixed number of buckets, and the second computes each document's weight from the
per-bucket log ratios. Adding Gumbel noise and taking the top scores samples without replacement. The cutoff is found
by counting, so the corpus is never sorted and no text is shuffled. Log values are stored as integers scaled by 1000.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    count_if,
    floor,
    left,
    lit,
    ln,
    monotonically_increasing_id,
    sha2,
    struct,
    when,
)

from ticketloom.functions.batches import batch_udf
from ticketloom.llm.buffers import batch_slices_by_size
from ticketloom.llm.hashed_ngrams import TokenizedTexts
from ticketloom.llm.words import text_or_empty
from ticketloom.scaling.lookups import join_lookup
from ticketloom.scaling.partial_sums import PartialSums
from ticketloom.scaling.ranking import add_group_index
from ticketloom.scaling.storage import materialize

MAX_BUCKETS = 2**23

_BATCH_BYTES = 2**18
_METRIC_COLUMNS = ["n_words", "n_features", "weight"]


@dataclass(frozen=True, eq=False)
class ImportanceModel:
    """Target-to-source log-likelihood ratios (`gains`) per hash bucket, for n-grams of up to `longest` words."""

    gains: np.ndarray
    longest: int

    def measure(self, texts: pa.Array) -> np.ndarray:
        """Return an array of shape (3, len(texts)): word counts, feature counts and summed log ratios."""
        batch_metrics = [np.empty((len(_METRIC_COLUMNS), 0), np.int64)]
        for words in _iter_word_batches(texts):
            feature_counts, weights = np.zeros((2, len(words.counts)), np.int64)
            for text_indices, checksums in words.ngram_checksums(self.longest):
                feature_counts += np.bincount(
                    text_indices, minlength=len(feature_counts)
                )
                np.add.at(
                    weights, text_indices, self.gains[checksums % len(self.gains)]
                )
            batch_metrics.append(np.stack([words.counts, feature_counts, weights]))
        return np.hstack(batch_metrics)


def fit_importance(
    docs: DataFrame, target: DataFrame, longest: int = 3, buckets: int = 10_000
) -> ImportanceModel:
    """Fit the model on n-gram counts from the full `text` of both DataFrames, with add-one smoothing per bucket.

    Null and empty texts contribute nothing, and duplicate rows are all counted. An empty DataFrame is treated as a
    uniform distribution over the buckets.
    """
    if longest < 1 or not 0 < buckets <= MAX_BUCKETS:
        raise ValueError(
            f"longest must be positive, and buckets between 1 and {MAX_BUCKETS}."
        )
    source_counts, target_counts = (
        [int(count) + 1 for count in _count_ngram_buckets(df, longest, buckets)]
        for df in (docs, target)
    )
    source_total = sum(source_counts)
    target_total = sum(target_counts)
    log_ratios = [
        math.floor(1000 * math.log(t * source_total / (s * target_total)))
        for s, t in zip(source_counts, target_counts)
    ]
    return ImportanceModel(np.array(log_ratios, np.int64), longest)


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    percent: float = 5,
    min_words: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Sample `percent` (rounded down) of the documents with at least `min_words` words, by importance weight.

    Returns one row per input row: `doc_id`, `n_words`, `n_features`, `weight`, `score` (the weight plus noise
    determined by `seed` and the id) and a 1-based `rank`, which is null for documents that were not sampled.

    Null and empty texts have weight 0, and long texts are not truncated. Ties are broken by the smaller id. Duplicate
    rows are ranked individually, so the cutoff may fall between them. Rows with a null id have a null score and are
    never sampled. Other columns are ignored; empty input returns an empty result.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be between 0 and 100.")

    @batch_udf(", ".join(f"{name} bigint" for name in _METRIC_COLUMNS))
    def compute_metrics(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(list(model.measure(texts)), _METRIC_COLUMNS)

    weighted_df = docs.select(
        col("doc_id").cast("bigint"), compute_metrics(text_or_empty("text")).alias("of")
    ).select("doc_id", "of.*")
    score = col("weight") + _gumbel_noise(seed)
    scored_df = materialize(
        weighted_df.withColumns({"score": score, "row": monotonically_increasing_id()})
    )

    is_eligible = (col("n_words") >= min_words) & col("doc_id").isNotNull()
    candidates_df = scored_df.filter(is_eligible)
    sort_keys = [-col("score"), col("doc_id"), col("row")]
    is_sampled = is_eligible & top_n_condition(
        candidates_df, sort_keys, int(percent * candidates_df.count() // 100)
    )
    sampled_df = add_group_index(
        scored_df.filter(is_sampled).withColumn("lag", sort_keys[0]),
        [],
        ["lag", "doc_id", "row"],
        "rank",
    )
    ranked_df = sampled_df.withColumn("rank", col("rank") + 1).drop("lag")
    return ranked_df.unionByName(
        scored_df.filter(~is_sampled), allowMissingColumns=True
    ).drop("row")


def select_sampled_documents(docs: DataFrame, sample_df: DataFrame) -> DataFrame:
    """Return the rows whose id was sampled by `resample`, adding or replacing `rank` with the id's best rank."""
    ranks_df = (
        sample_df.dropna(subset="rank")
        .groupBy("doc_id")
        .agg(F.min("rank").alias("rank"))
    )
    keyed_df = docs.drop("rank").select("doc_id", struct("*").alias("row"))
    return join_lookup(keyed_df, ranks_df, ["doc_id"], "inner").select("row.*", "rank")


def top_n_condition(df: DataFrame, sort_keys: list[Column], n: int) -> Column:
    """Build a predicate matching the first `n` rows of a materialized DataFrame, ordered by a unique integer key tuple.

    Binary-searches for the cutoff of the first key, then for that of the next key among the tied rows. Each iteration
    runs one aggregation, which also finds the nearest values on both sides of the midpoint to skip empty ranges.
    """
    before_cutoff = lit(False)
    at_cutoff = lit(n > 0)
    for key in sort_keys if n else ():
        tied_df, accepted_count = df.filter(at_cutoff), 0
        low, high = tied_df.agg(F.min(key), F.max(key)).first()
        while low < high:
            in_lower_half = key <= (low + high) // 2
            boundary_aggs = F.max(when(in_lower_half, key)), F.min(
                when(~in_lower_half, key)
            )
            lower_count, lower_max, upper_min = tied_df.agg(
                count_if(in_lower_half), *boundary_aggs
            ).first()
            if lower_count == n:
                return before_cutoff | (at_cutoff & in_lower_half)
            low, high, accepted_count = (
                (low, lower_max, accepted_count)
                if lower_count > n
                else (upper_min, high, lower_count)
            )
        before_cutoff = before_cutoff | (at_cutoff & (key < low))
        at_cutoff = at_cutoff & (key == low)
        n = n - accepted_count
    return before_cutoff | at_cutoff


def _gumbel_noise(seed: int) -> Column:
    id_hash = conv(
        left(sha2(concat(lit(f"{seed}:"), "doc_id"), 256), lit(8)), 16, 10
    ).cast("double")
    return floor(-1000 * ln(-ln((id_hash + 0.5) / 2**32)))


def _iter_word_batches(texts: pa.Array) -> Iterator[TokenizedTexts]:
    return (
        TokenizedTexts(texts[batch_slice])
        for batch_slice in batch_slices_by_size(
            pc.binary_length(texts).fill_null(0).to_numpy(), _BATCH_BYTES
        )
    )


def _count_ngram_buckets(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    def accumulate_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for words in _iter_word_batches(batch["text"]):
            for _, checksums in words.ngram_checksums(longest):
                np.add.at(counts, checksums % buckets, 1.0)

    return PartialSums(docs.select(text_or_empty("text").alias("text"))).run(
        (buckets,), accumulate_counts
    )
