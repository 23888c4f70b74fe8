"""Latent Dirichlet allocation for many categories at once.

MLlib fits one corpus per call, which would require a series of jobs for every category. Here each pass of
variational EM covers all categories: tasks infer the topics of the documents in their partition and aggregate the
expected counts, so a dominant category does not cause skew.

A fitted model is updated with new documents by stochastic variational inference (Hoffman, Blei and Bach 2010): the
same pass runs on each mini-batch in turn, and the model is interpolated towards that mini-batch's estimate.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_sort,
    arrays_zip,
    avg,
    coalesce,
    col,
    concat,
    desc,
    inline,
    isnotnull,
    lit,
    pmod,
    posexplode,
    size,
    xxhash64,
    zeroifnull,
    zip_with,
)

from ticketloom.functions import dirichlet
from ticketloom.functions.arrays import filter_by_parallel, let, coalesce_empty, total
from ticketloom.functions.batches import batch_udf
from ticketloom.functions.vectors import (
    scatter_add_rows,
    arg_max,
    from_matrix,
    list_lengths,
    unflatten,
    to_matrix,
)
from ticketloom.operators.corpus import dictionary
from ticketloom.operators.topic_model import MAX_MODEL_ELEMENTS
from ticketloom.scaling.lookups import join_lookup, lookup_array_items
from ticketloom.scaling.partial_sums import PartialSums
from ticketloom.scaling.ranking import top_k_per_group
from ticketloom.scaling.sizing import collect_bounded
from ticketloom.scaling.storage import (
    materialize,
    run_concurrently,
    save_table,
    new_scratch_path,
)

_DOCUMENTS_PER_CHUNK = 10_000

ArrayOrColumn = np.ndarray | Column
# Maps (words in this pass, words already seen) to (learning rate, scale for old counts, scale for new counts).
UpdateSchedule = Callable[
    [ArrayOrColumn, ArrayOrColumn], tuple[ArrayOrColumn, ArrayOrColumn, ArrayOrColumn]
]


def _batch_schedule(
    arrived: ArrayOrColumn, seen: ArrayOrColumn
) -> tuple[ArrayOrColumn, ArrayOrColumn, ArrayOrColumn]:
    zeros = arrived * 0
    return zeros + 1, zeros, zeros + 1


def _online_schedule(
    decay: float, arrived: ArrayOrColumn, seen: ArrayOrColumn
) -> tuple[ArrayOrColumn, ArrayOrColumn, ArrayOrColumn]:
    """Scale old and new counts to the total word count. An epsilon avoids division by zero when no words are new."""
    total_words = seen + arrived
    rate = (arrived / total_words) ** decay
    return (
        rate,
        (1 - rate) * total_words / seen,
        rate * total_words / (arrived + 1e-100),
    )


def _interpolate(
    old: ArrayOrColumn, new: ArrayOrColumn, rate: ArrayOrColumn
) -> ArrayOrColumn:
    return (1 - rate) * old + rate * new


def _build_topic_array(topics: int, value_fn: Callable[[int], Column]) -> Column:
    return array(*(value_fn(topic) for topic in range(topics)))


def _normalize_to_proportions(array_col: str) -> Column:
    return let(
        total(array_col),
        lambda array_sum: F.transform(array_col, lambda x: x / array_sum),
    )


@dataclass(frozen=True)
class LdaModel:
    """The fitted topics of every category, stored as two tables.

    `terms` is the dictionary: `category`, `term`, `number`, and the term's expected `counts` in each topic.
    `categories` has `category`, `documents`, `vocabulary`, the document `prior` and each topic's `totals`.
    `tolerance` is the convergence threshold for per-document topic inference.
    """

    topics: int
    terms: DataFrame
    categories: DataFrame
    tolerance: float = dirichlet.TOLERANCE

    def save(self, path: str) -> "LdaModel":
        """Write both tables to a new directory and return a model backed by the saved tables."""
        saved_tables = run_concurrently(
            self.terms.sparkSession,
            lambda: save_table(self.terms, f"{path}/terms"),
            lambda: save_table(self.categories, f"{path}/categories"),
        )
        return LdaModel(self.topics, *saved_tables, self.tolerance)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LdaModel":
        """Load a saved model."""
        categories = spark.read.parquet(f"{path}/categories")
        topics = categories.agg(F.max(size("prior"))).first()[0] or 0
        return cls(topics, spark.read.parquet(f"{path}/terms"), categories)

    def term_weights(self) -> DataFrame:
        """Return the expected `occurrences` and the probability (`weight`) per category, `topic` and `term`."""
        terms = join_lookup(self.terms, self.categories, ["category"], "inner")
        by_topic = terms.select("*", posexplode("counts").alias("topic", "occurrences"))
        weight = (col("occurrences") / col("totals")[col("topic")]).alias("weight")
        return by_topic.select(
            "category",
            "topic",
            "term",
            "occurrences",
            weight,
            "documents",
            "vocabulary",
        )

    def top_terms(self, n: int) -> DataFrame:
        """Return the `n` most probable terms of each topic, with their rank."""
        ranked = top_k_per_group(
            self.term_weights(), ["category", "topic"], [desc("weight"), "term"], n
        )
        return ranked.select(
            "category", "topic", "rank", "term", "weight", "documents", "vocabulary"
        )

    def topic_shares(self) -> DataFrame:
        """Return each topic's `share` of the words in its category."""
        return self.categories.select(
            "category",
            posexplode(_normalize_to_proportions("totals")).alias("topic", "share"),
        )

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add each document's topic `mixture` and the most probable topic of each term as `term_topics`.

        Only documents in fitted categories are returned. An out-of-vocabulary term gets its topic from the rest of
        its document.
        """
        term_topics = F.transform("inferred.shares", arg_max).alias("term_topics")
        mixture = _normalize_to_proportions("inferred.posterior").alias("mixture")
        return self._infer(documents).select(*documents.columns, mixture, term_topics)

    def known_terms(self, corpus: DataFrame) -> DataFrame:
        """Replace `tokens` with the distinct `terms` that are in the dictionary of the document's category."""
        term_lookup = self.terms.select(
            "category", col("term").alias("key"), lit(True).alias("value")
        )
        distinct = corpus.withColumn(
            "terms", array_sort(array_distinct("tokens"))
        ).drop("tokens")
        flagged = lookup_array_items(
            distinct, "terms", term_lookup, "_is_known", group="category"
        )
        return flagged.withColumn(
            "terms", filter_by_parallel("terms", "_is_known", isnotnull)
        ).drop("_is_known")

    def updated(
        self,
        documents: DataFrame,
        decay: float = 0.7,
        batch_size: int = 500,
        max_batches: int = 8,
        max_broadcast_numbers: int = MAX_MODEL_ELEMENTS,
    ) -> "LdaModel":
        """Return the model after one online pass over new documents, without rereading earlier ones.

        `documents` is the materialized output of `known_terms`. It is hash-partitioned into mini-batches of about
        `batch_size` documents, or larger ones if needed to stay within `max_batches`. A batch's learning rate is its
        share of all words so far to the power of `decay`: at 1 all words have equal weight, and towards 0.5 older
        ones are forgotten faster. A category's topics are unchanged if its new documents have no known terms.
        """
        new_doc_counts = documents.groupBy("category").count()
        with_counts = self.categories.join(new_doc_counts, "category", "left")
        categories = with_counts.withColumn(
            "documents", col("documents") + zeroifnull("count")
        ).drop("count")
        model = replace(self, categories=categories)

        non_empty = documents.filter(size("terms") > 0)
        path = new_scratch_path(documents.sparkSession)
        if not (
            num_batches := min(math.ceil(non_empty.count() / batch_size), max_batches)
        ):
            return model
        bucketed = non_empty.withColumn(
            "n", pmod(xxhash64("ticket_id", lit(num_batches)), lit(num_batches))
        )
        bucketed.write.partitionBy("n").parquet(path)
        staged = documents.sparkSession.read.schema(bucketed.schema).parquet(path)
        batches = [staged.filter(col("n") == n) for n in range(num_batches)]
        schedule = partial(_online_schedule, decay)
        collected_terms = collect_bounded(
            self.terms, max_broadcast_numbers // self.topics
        )
        if collected_terms is None:
            return _fit_by_joins(batches, model, schedule)
        return _fit_in_tasks(
            batches,
            collected_terms,
            categories.drop("totals").toArrow(),
            self.topics,
            1,
            schedule,
            self.tolerance,
        )

    def _infer(self, documents: DataFrame) -> DataFrame:
        """Add the `inferred` column, broadcasting or joining the model depending on its size."""
        topics, tolerance = self.topics, self.tolerance

        @batch_udf(
            "posterior array<double>, logs array<double>, shares array<array<double>>"
        )
        def infer_topics(
            counts: pa.Array, totals: pa.Array, priors: pa.Array
        ) -> pa.Array:
            lengths = list_lengths(counts)
            term_counts = to_matrix(counts.flatten(), topics)
            term_totals = to_matrix(totals, topics).repeat(lengths, axis=0)
            affinities = dirichlet.term_affinities(
                np.where(term_counts > 0, term_counts, term_totals), term_totals
            )
            posteriors, shares = dirichlet.infer_topic_distributions(
                lengths, affinities, to_matrix(priors, topics), tolerance
            )
            expected_logs = dirichlet.dirichlet_expectation(posteriors)
            columns = [
                from_matrix(posteriors),
                from_matrix(expected_logs),
                unflatten(from_matrix(shares), lengths),
            ]
            return pa.StructArray.from_arrays(columns, ["posterior", "logs", "shares"])

        counts_lookup = self.terms.select(
            "category", col("term").alias("key"), col("counts").alias("value")
        )
        with_priors = join_lookup(
            documents,
            self.categories.select("category", "totals", "prior"),
            ["category"],
            "inner",
        )
        with_counts = lookup_array_items(
            with_priors, "terms", counts_lookup, "_counts", group="category"
        )
        return with_counts.withColumn(
            "inferred", infer_topics("_counts", "totals", "prior")
        )


def fit_lda(
    documents: DataFrame,
    sizes: DataFrame,
    topics: int,
    passes: int = 10,
    seed: int = 100,
    max_broadcast_numbers: int = MAX_MODEL_ELEMENTS,
    tolerance: float = dirichlet.TOLERANCE,
) -> LdaModel:
    """Fit `topics` topics, with a learned document prior, for each category in `sizes`.

    `documents` is a materialized table of `ticket_id`, `category` and `terms`; every occurrence of a term is
    counted. `sizes` has `category`, `documents` and `vocabulary`. A model of up to `max_broadcast_numbers` elements
    is broadcast in each pass; a larger one stays distributed and is joined to the documents.
    """
    uniform_prior = array_repeat(lit(1 / topics), topics)
    categories = sizes.filter("vocabulary > 0").select(
        "category", "documents", "vocabulary", uniform_prior.alias("prior")
    )
    documents = documents.filter(size("terms") > 0).select(
        "ticket_id", "category", "terms"
    )
    documents = join_lookup(
        documents, categories.select("category"), ["category"], "inner"
    )

    # Initialize counts near 1 with hash-based jitter, which is enough to break the symmetry between topics.
    initial_counts = _build_topic_array(
        topics,
        lambda topic: 1 + xxhash64("category", "term", lit([topic, seed])) / 2.0**65,
    )
    terms = dictionary(documents, "terms").withColumn("counts", initial_counts)
    collected_terms = collect_bounded(terms, max_broadcast_numbers // topics)
    if collected_terms is None:
        return _fit_by_joins(
            [documents] * passes,
            _build_model_with_totals(topics, terms, categories, tolerance),
            _batch_schedule,
        )
    # Every category has at least one term, so the limit on collected terms also bounds the categories.
    return _fit_in_tasks(
        [documents],
        collected_terms,
        categories.toArrow(),
        topics,
        passes,
        _batch_schedule,
        tolerance,
    )


def _fit_in_tasks(
    batches: Sequence[DataFrame],
    terms: pa.Table,
    categories: pa.Table,
    topics: int,
    passes: int,
    schedule: UpdateSchedule,
    tolerance: float,
) -> LdaModel:
    """Run `passes` EM passes over each batch in turn, broadcasting the model from the driver."""
    spark = batches[0].sparkSession
    terms = terms.sort_by([("category", "ascending"), ("number", "ascending")])
    term_categories = pc.index_in(
        terms["category"], categories["category"].combine_chunks()
    ).to_numpy()
    term_index = pa.table(
        {
            "category": terms["category"],
            "key": terms["term"],
            "value": np.arange(len(terms)),
        }
    )

    def sum_by_category(counts: np.ndarray) -> np.ndarray:
        totals = np.zeros((len(categories), topics))
        scatter_add_rows(totals, term_categories, counts)
        return totals

    counts, priors = (
        to_matrix(column.combine_chunks(), topics)
        for column in (terms["counts"], categories["prior"])
    )
    for documents in batches:
        indexed = lookup_array_items(
            documents,
            "terms",
            spark.createDataFrame(term_index),
            "places",
            group="category",
        )
        corpus = PartialSums(materialize(indexed.select("places")))
        for _ in range(passes):
            totals = sum_by_category(counts)
            affinities = dirichlet.term_affinities(counts, totals[term_categories])
            expected_counts, mean_logs = _run_e_step(
                corpus, affinities, priors, term_categories, tolerance
            )
            seen = totals.sum(axis=1) - categories["vocabulary"].to_numpy()
            rate, old_scale, new_scale = schedule(
                sum_by_category(expected_counts).sum(axis=1)[:, None], seen[:, None]
            )
            counts = (
                _interpolate(1 / topics, counts, old_scale[term_categories])
                + new_scale[term_categories] * expected_counts
            )
            priors = _interpolate(
                priors, dirichlet.update_priors(priors, mean_logs), rate
            )

    terms = terms.drop_columns("counts").append_column("counts", from_matrix(counts))
    categories = categories.drop_columns("prior").append_column(
        "prior", from_matrix(priors)
    )
    categories = categories.append_column(
        "totals", from_matrix(sum_by_category(counts))
    )
    return LdaModel(
        topics,
        spark.createDataFrame(terms),
        spark.createDataFrame(categories),
        tolerance,
    )


def _run_e_step(
    corpus: PartialSums,
    affinities: np.ndarray,
    priors: np.ndarray,
    term_categories: np.ndarray,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the expected counts per term and the mean expected log topic proportions per category, in one pass."""
    offsets = [len(affinities), len(affinities) + len(priors)]

    def accumulate(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        expected_counts, log_sums, doc_counts = np.split(sums, offsets)
        lengths = list_lengths(batch["places"])
        term_ids = batch["places"].flatten().to_numpy()
        categories = term_categories[term_ids[np.cumsum(lengths) - 1]]
        posteriors, shares = dirichlet.infer_topic_distributions(
            lengths, affinities[term_ids], priors[categories], tolerance
        )
        scatter_add_rows(expected_counts, term_ids, shares)
        scatter_add_rows(
            log_sums, categories, dirichlet.dirichlet_expectation(posteriors)
        )
        doc_counts += np.bincount(categories, minlength=len(priors))[:, None]

    shape = offsets[1] + len(priors), priors.shape[1]
    expected_counts, log_sums, doc_counts = np.split(
        corpus.run(shape, accumulate, _DOCUMENTS_PER_CHUNK), offsets
    )
    return expected_counts, log_sums / np.maximum(doc_counts, 1)


def _build_model_with_totals(
    topics: int, terms: DataFrame, categories: DataFrame, tolerance: float
) -> LdaModel:
    terms = materialize(terms)
    totals = terms.groupBy("category").agg(
        _build_topic_array(topics, lambda t: F.sum(col("counts")[t])).alias("totals")
    )
    return LdaModel(
        topics,
        terms,
        materialize(categories.drop("totals").join(totals, "category")),
        tolerance,
    )


def _fit_by_joins(
    batches: Sequence[DataFrame], model: LdaModel, schedule: UpdateSchedule
) -> LdaModel:
    """Run one EM pass over each batch in turn, joining the model to the documents."""
    topics = model.topics

    @batch_udf("array<double>")
    def estimate_prior(priors: pa.Array, mean_logs: pa.Array) -> pa.Array:
        return from_matrix(
            dirichlet.update_priors(
                to_matrix(priors, topics), to_matrix(mean_logs, topics)
            )
        )

    expected_counts = _build_topic_array(
        topics, lambda topic: F.sum(col("shares")[topic])
    ).alias("expected")
    mean_logs = _build_topic_array(
        topics, lambda topic: avg(col("shares")[topic])
    ).alias("mean_logs")
    # Append each document's expected log topic proportions as an extra entry, keyed by a null term.
    terms = concat("terms", array(lit(None))).alias("term")
    shares = concat("inferred.shares", array("inferred.logs")).alias("shares")

    rate, old_scale, new_scale = schedule(
        zeroifnull("words"), total("totals") - col("vocabulary")
    )
    prior_estimate = estimate_prior("prior", "mean_logs")

    def update_count(old_count: Column, batch_count: Column) -> Column:
        return _interpolate(1 / topics, old_count, col("keep")) + col(
            "gain"
        ) * coalesce(batch_count, lit(0.0))

    for documents in batches:
        inferred = model._infer(documents)
        exploded = inferred.select(
            "category", size("terms").alias("words"), inline(arrays_zip(terms, shares))
        )
        stats = materialize(
            exploded.groupBy("category", "term").agg(
                expected_counts, mean_logs, F.sum("words").alias("words")
            )
        )
        category_stats = model.categories.join(
            stats.filter("term IS NULL"), "category", "left"
        )
        with_rates = materialize(
            category_stats.withColumns(
                {
                    "rate": rate,
                    "keep": old_scale,
                    "gain": new_scale,
                    "suggested": prior_estimate,
                }
            )
        )
        term_stats = model.terms.join(
            stats.select("category", "term", "expected"), ["category", "term"], "left"
        )
        updated = join_lookup(
            term_stats, with_rates.select("category", "keep", "gain"), ["category"]
        )
        updated = updated.withColumn(
            "counts", zip_with("counts", coalesce_empty("expected"), update_count)
        )
        prior = zip_with(
            "prior", "suggested", lambda old, new: _interpolate(old, new, col("rate"))
        )
        categories = with_rates.withColumn("prior", prior).select(
            model.categories.columns
        )
        model = _build_model_with_totals(
            topics, updated.select(model.terms.columns), categories, model.tolerance
        )
    return model
