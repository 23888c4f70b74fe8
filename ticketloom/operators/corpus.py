"""Build a topic modelling corpus from descriptions: lemmatization, phrase detection, dictionaries and TF-IDF.

A corpus has one row per document, with `ticket_id`, `category` and `tokens`; each category is modelled
independently. Statistics are aggregated into vocabulary-sized tables and looked up per row, so documents
are never grouped by category and a dominant category does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    inline,
    inline_outer,
    lit,
    log2,
    lower,
    posexplode_outer,
    zip_with,
)

from ticketloom.functions.arrays import (
    bag_of_words,
    merge_marked_bigrams,
    filter_by_parallel,
    bigrams,
    next_tokens,
)
from ticketloom.functions.cleaning import strip_markup
from ticketloom.functions.text import or_default, unaccented_tokens, split_words
from ticketloom.functions.vectors import unit
from ticketloom.models.interfaces import Tagger
from ticketloom.operators.inference import apply_model
from ticketloom.scaling.lookups import join_lookup, lookup_array_items, explode_non_null
from ticketloom.scaling.ranking import add_group_index
from ticketloom.scaling.storage import (
    glob_paths,
    materialize,
    resolve_output_folder,
    save_table,
)

CONTENT_WORD_CLASSES = ("NOUN", "ADJ", "VERB", "ADV")
MIN_DOCUMENTS = 10


def documents(tickets: DataFrame, tokens: Column) -> DataFrame:
    """Build a corpus from the tickets that have a description. A null category becomes 'Unknown'."""
    return tickets.filter(col("description").isNotNull()).select(
        "ticket_id",
        or_default("category", "Unknown").alias("category"),
        tokens.alias("tokens"),
    )


def lemmatize(
    tickets: DataFrame,
    tagger: DataFrame | Tagger,
    pos_tags: Sequence[str] = CONTENT_WORD_CLASSES,
) -> DataFrame:
    """Add `lemmas`: the cleaned description's content words, lemmatized and split into unaccented tokens, in order.

    `tagger` is either a lexicon table of `token`, `lemma` and `pos`, or a model that tags words in context.
    """
    cleaned = strip_markup("description")
    if not isinstance(tagger, DataFrame):
        tagged = apply_model(
            tagger, cleaned, "array<struct<lemma: string, pos: string>>"
        )
        content_lemmas = F.filter("lemmas", lambda word: word["pos"].isin(*pos_tags))[
            "lemma"
        ]
        return tickets.withColumn("lemmas", tagged).withColumn(
            "lemmas", unaccented_tokens(array_join(content_lemmas, " "))
        )

    lexicon = tagger.filter(col("pos").isin(*pos_tags))
    lemma_lookup = lexicon.select(
        col("token").alias("key"), unaccented_tokens("lemma").alias("value")
    )
    with_lemmas = lookup_array_items(
        tickets, split_words(lower(cleaned)), lemma_lookup, "lemmas"
    )
    return with_lemmas.withColumn("lemmas", flatten(array_compact("lemmas")))


def compute_corpus_stats(
    corpus: DataFrame, tokens_col: str = "tokens", min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return each category's document count, token count and vocabulary size, and whether it is large enough to model."""
    occurrences = corpus.select(
        "category", posexplode_outer(tokens_col).alias("place", "token")
    )
    is_document_start = coalesce("place", lit(0)) == 0
    token_counts = occurrences.groupBy("category", "token").agg(
        count_if(is_document_start).alias("opened"), count("token").alias("uses")
    )
    stats = token_counts.groupBy("category").agg(
        F.sum("opened").alias("documents"),
        F.sum("uses").alias("tokens"),
        count("token").alias("vocabulary"),
    )
    return stats.withColumn("modelled", col("documents") >= min_documents)


def find_phrases(
    corpus: DataFrame, min_count: int = 5, threshold: float = 50
) -> DataFrame:
    """Find each category's collocations: bigrams (`first`, `second`) that occur far more often than by chance.

    `score` is the phrase score of Mikolov et al. (2013), multiplied by the number of distinct tokens and bigrams.
    """
    token_pairs = arrays_zip(
        col("tokens").alias("first"), next_tokens("tokens").alias("second")
    )
    # A document's last token is paired with null, so unigram counts can be derived from the bigram counts.
    bigram_counts = materialize(
        corpus.select("category", inline(token_pairs))
        .groupBy("category", "first", "second")
        .count()
    )
    unigram_counts = bigram_counts.groupBy("category", col("first").alias("token")).agg(
        F.sum("count").cast("double").alias("uses"), count("second").alias("partners")
    )
    vocab_sizes = unigram_counts.groupBy("category").agg(
        F.sum(col("partners") + 1.0).alias("variety")
    )

    candidates = bigram_counts.filter(
        col("second").isNotNull() & (col("count") > min_count)
    )
    for side in ("first", "second"):
        side_counts = unigram_counts.select(
            "category", col("token").alias(side), col("uses").alias(f"{side}_uses")
        )
        candidates = join_lookup(candidates, side_counts, ["category", side])
    score = (
        (col("count") - min_count)
        * col("variety")
        / (col("first_uses") * col("second_uses"))
    )
    scored = join_lookup(candidates, vocab_sizes, ["category"]).select(
        "category", "first", "second", score.alias("score")
    )
    return scored.filter(col("score") > threshold)


def merge_phrases(
    corpus: DataFrame,
    min_count: int = 5,
    threshold: float = 50,
    passes: int = 2,
    phrases_dir: str | None = None,
) -> DataFrame:
    """Detect phrases and join their tokens with '_'. Each pass runs on the previous output to find longer phrases.

    The phrases from each pass are saved under `phrases_dir`, if given.
    """
    output_dir = resolve_output_folder(corpus.sparkSession, phrases_dir)
    for pass_index in range(passes):
        corpus = materialize(corpus)
        phrases = save_table(
            find_phrases(corpus, min_count, threshold),
            f"{output_dir}/pass-{pass_index:03}",
        )
        corpus = _apply_phrases(corpus, phrases)
    return corpus


def merge_saved_phrases(corpus: DataFrame, phrases_dir: str) -> DataFrame:
    """Apply the phrases saved by `merge_phrases` to new documents, one pass at a time."""
    for pass_path in glob_paths(corpus.sparkSession, f"{phrases_dir}/pass-*"):
        corpus = _apply_phrases(
            materialize(corpus), corpus.sparkSession.read.parquet(pass_path)
        )
    return corpus


def copy_phrases(spark: SparkSession, phrases_dir: str, target_dir: str) -> None:
    """Copy saved phrases to another directory."""
    for pass_path in glob_paths(spark, f"{phrases_dir}/pass-*"):
        spark.read.parquet(pass_path).write.parquet(
            f"{target_dir}/{pass_path.rsplit('/', 1)[1]}"
        )


def _apply_phrases(corpus: DataFrame, phrases: DataFrame) -> DataFrame:
    phrase_lookup = phrases.select(
        "category",
        concat_ws(" ", "first", "second").alias("key"),
        lit(True).alias("value"),
    )
    marked = lookup_array_items(
        corpus, bigrams("tokens"), phrase_lookup, "_is_phrase", group="category"
    )
    return marked.withColumn(
        "tokens", merge_marked_bigrams("tokens", "_is_phrase")
    ).drop("_is_phrase")


def to_bag_of_words(corpus: DataFrame) -> DataFrame:
    """Replace each document's `tokens` with its sorted distinct `terms` and their `counts`."""
    return corpus.select("*", inline_outer(array(bag_of_words("tokens")))).drop(
        "tokens"
    )


def dictionary(corpus: DataFrame, terms_col: str = "tokens") -> DataFrame:
    """Return each category's distinct terms, indexed from 0 in code point order."""
    distinct_terms = explode_non_null(corpus, terms_col, "term", "category").distinct()
    return add_group_index(distinct_terms, ["category"], ["term"], "number")


def with_term_ids(bow_corpus: DataFrame, term_dictionary: DataFrame) -> DataFrame:
    """Add `term_ids`: the index of each of the `terms` in `term_dictionary`."""
    id_lookup = term_dictionary.select(
        "category", col("term").alias("key"), col("number").alias("value")
    )
    return lookup_array_items(
        bow_corpus, "terms", id_lookup, "term_ids", group="category"
    )


def compute_tfidf(corpus: DataFrame) -> DataFrame:
    """Return the bag-of-words corpus with L2-normalized `weights`: count * log2(documents / document frequency)."""
    # Append a null sentinel term to every document, so its document frequency is the category's document count.
    term = explode(concat(array_distinct("tokens"), array(lit(None)))).alias("key")
    doc_freqs = materialize(
        corpus.select("category", term).groupBy("category", "key").count()
    )
    doc_counts = doc_freqs.filter(col("key").isNull()).select(
        "category", col("count").alias("documents")
    )
    idf_lookup = join_lookup(doc_freqs, doc_counts, ["category"]).withColumn(
        "value", log2(col("documents") / col("count"))
    )
    with_idf = lookup_array_items(
        to_bag_of_words(corpus), "terms", idf_lookup, "weights", group="category"
    )
    return with_idf.withColumn(
        "weights", unit(zip_with("counts", "weights", lambda tf, idf: tf * idf))
    )


def prune_terms(corpus: DataFrame, min_weight: float = 0.04) -> DataFrame:
    """Return the bag-of-words corpus, keeping only the terms and counts with a TF-IDF weight of at least `min_weight`."""
    pruned_cols = {
        name: filter_by_parallel(name, "weights", lambda weight: weight >= min_weight)
        for name in ("terms", "counts")
    }
    return compute_tfidf(corpus).withColumns(pruned_cols).drop("weights")


def with_vocabulary_size(bow_corpus: DataFrame) -> DataFrame:
    """Add `vocabulary`: the number of distinct terms in the document's category."""
    bow_corpus = materialize(bow_corpus)
    vocab_sizes = compute_corpus_stats(bow_corpus, "terms").select(
        "category", "vocabulary"
    )
    return join_lookup(bow_corpus, vocab_sizes, ["category"]).select(
        *bow_corpus.columns, "vocabulary"
    )
