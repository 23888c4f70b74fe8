"""Latent Dirichlet allocation (LDA) topic modelling of ticket descriptions, per category or across all tickets.

Jobs that fit a model pass their `options`, such as `passes` and `tolerance`, to `fit_lda`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from ticketloom.functions.vectors import arg_max
from ticketloom.operators import corpus, topic_viewer
from ticketloom.operators.lda import LdaModel, fit_lda
from ticketloom.scaling.lookups import explode_non_null
from ticketloom.scaling.storage import (
    materialize_and_clean_up,
    materialize,
    resolve_output_folder,
    run_concurrently,
)
from ticketloom.sources.tables import read_repartitioned, read_table

__all__ = [
    "lda_by_category",
    "lda_global",
    "lda_word_topics",
    "lda_term_relevance",
    "update_lda",
]

TOPICS_PER_CATEGORY = 8
TOPICS_OVERALL = 13


def _build_lemma_corpus(
    tickets: DataFrame, data_dir: str, by_category: bool
) -> DataFrame:
    if not by_category:
        tickets = tickets.withColumn("category", lit("all"))
    lemmatized_df = corpus.lemmatize(
        tickets, read_table(tickets.sparkSession, data_dir, "lexicon")
    )
    return corpus.documents(lemmatized_df, col("lemmas"))


def _prepare(
    spark: SparkSession,
    data_dir: str,
    by_category: bool,
    model_dir: str | None = None,
    only: Column | str = "true",
) -> tuple[DataFrame, DataFrame]:
    """Return each document's distinct lemmas and phrases after pruning, and per-corpus sizes with a `fitted` flag."""
    tickets = read_repartitioned(spark, data_dir, "tickets").filter(only)
    phrases_dir = model_dir and f"{model_dir}/phrases"

    def build_phrase_corpus() -> DataFrame:
        return corpus.merge_phrases(
            _build_lemma_corpus(tickets, data_dir, by_category), phrases_dir=phrases_dir
        )

    documents = materialize_and_clean_up(
        spark,
        lambda: corpus.prune_terms(
            materialize_and_clean_up(spark, build_phrase_corpus)
        ).drop("counts"),
    )
    sizes = corpus.compute_corpus_stats(
        documents, "terms", corpus.MIN_DOCUMENTS if by_category else 1
    )
    return documents, materialize(
        sizes.withColumn("fitted", col("modelled") & (col("vocabulary") > 0))
    )


def _fit(
    documents: DataFrame, sizes: DataFrame, by_category: bool, **options: float
) -> LdaModel:
    return fit_lda(
        documents,
        sizes.filter("fitted"),
        TOPICS_PER_CATEGORY if by_category else TOPICS_OVERALL,
        **options,
    )


def lda_by_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options: float
) -> DataFrame:
    """Fit 8 topics per category and return the top 30 terms of each topic.

    Writes phrases, dictionaries and topics to `lda_model`, and the categories too small to fit to `skipped.parquet`.
    """
    folder = resolve_output_folder(spark, output_dir)
    documents, sizes = _prepare(
        spark, data_dir, by_category=True, model_dir=f"{folder}/lda_model"
    )
    sizes.filter("NOT fitted").select(
        "category", "documents", "vocabulary"
    ).write.parquet(f"{folder}/skipped.parquet")
    return (
        _fit(documents, sizes, by_category=True, **options)
        .save(f"{folder}/lda_model")
        .top_terms(30)
    )


def lda_global(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options: float
) -> DataFrame:
    """Fit 13 topics across all descriptions and return the top 10 terms of each topic.

    Writes phrases, dictionary and topics to `lda_model`, and each topic's share to `topic_shares.parquet`.
    """
    folder = resolve_output_folder(spark, output_dir)
    documents, sizes = _prepare(
        spark, data_dir, by_category=False, model_dir=f"{folder}/lda_model"
    )
    model = _fit(documents, sizes, by_category=False, **options).save(
        f"{folder}/lda_model"
    )
    model.topic_shares().drop("category").write.parquet(
        f"{folder}/topic_shares.parquet"
    )
    return model.top_terms(10).drop("category")


def lda_word_topics(spark: SparkSession, data_dir: str, **options: float) -> DataFrame:
    """Fit the 13-topic global model and return each document's topic mixture, dominant topic and per-term topics."""
    documents, sizes = _prepare(spark, data_dir, by_category=False)
    document_topics_df = _fit(documents, sizes, by_category=False, **options).transform(
        documents
    )
    return document_topics_df.select(
        "ticket_id",
        arg_max("mixture").alias("topic"),
        "mixture",
        "terms",
        "term_topics",
    )


def lda_term_relevance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    by_category: bool = True,
    **options: float,
) -> DataFrame:
    """Compute topic prevalence and term relevance for the topic viewer, per category or globally.

    Also writes `salient_terms.parquet` and `topic_distances.parquet`.
    """
    folder = resolve_output_folder(spark, output_dir)
    weights_df = _fit(
        *_prepare(spark, data_dir, by_category), by_category, **options
    ).term_weights()
    counts_df = materialize(
        weights_df.select("category", "topic", col("term").alias("word"), "occurrences")
    )
    run_concurrently(
        spark,
        lambda: topic_viewer.salient_words(counts_df).write.parquet(
            f"{folder}/salient_terms.parquet"
        ),
        lambda: topic_viewer.divergences(counts_df).write.parquet(
            f"{folder}/topic_distances.parquet"
        ),
    )
    return topic_viewer.relevant_words(counts_df)


def update_lda(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    new_from: str = "2024-01-01",
    by_category: bool = False,
    **options: float,
) -> DataFrame:
    """Update a saved model with tickets created on or after `new_from`, and return the old and new term weights.

    `model_dir` is the `lda_model` output of this job, `lda_global`, or (if `by_category` is set) `lda_by_category`.
    If omitted, an initial model is fitted on the remaining tickets and saved to `first_model`. The updated model is
    written to `lda_model`. `options` are passed to `LdaModel.updated`.
    """
    folder = resolve_output_folder(spark, output_dir)
    is_new = col("created") >= lit(new_from).cast("timestamp_ntz")
    if not model_dir:
        model_dir = f"{folder}/first_model"
        _fit(
            *_prepare(
                spark, data_dir, by_category, model_dir, ~is_new.eqNullSafe(True)
            ),
            by_category,
        ).save(model_dir)

    base_model = LdaModel.load(spark, model_dir)
    new_corpus_df = _build_lemma_corpus(
        read_repartitioned(spark, data_dir, "tickets").filter(is_new),
        data_dir,
        by_category,
    )
    documents = materialize_and_clean_up(
        spark,
        lambda: base_model.known_terms(
            corpus.merge_saved_phrases(new_corpus_df, f"{model_dir}/phrases")
        ),
    )
    updated_model = base_model.updated(documents, **options).save(f"{folder}/lda_model")
    corpus.copy_phrases(spark, f"{model_dir}/phrases", f"{folder}/lda_model/phrases")

    old_weights_df = base_model.term_weights().select(
        "category", "topic", "term", col("weight").alias("old_weight")
    )
    doc_freq_df = (
        explode_non_null(documents, "terms", "term", "category")
        .groupBy("category", "term")
        .count()
    )
    joined_df = old_weights_df.join(
        updated_model.term_weights(), ["category", "topic", "term"]
    ).join(doc_freq_df, ["category", "term"], "left")
    report_df = joined_df.select(
        *old_weights_df.columns, "weight", zeroifnull("count").alias("new_documents")
    )
    return report_df if by_category else report_df.drop("category")
