"""Topic descriptions: class-based TF-IDF keywords (Grootendorst 2022), representative documents and overviews."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    concat,
    concat_ws,
    count,
    get,
    inline,
    log1p,
    sqrt,
    struct,
    when,
    zip_with,
)

from ticketloom.functions.arrays import bigrams, coalesce_empty
from ticketloom.functions.text import or_default, words
from ticketloom.functions.vectors import dot, norm, safe_divide
from ticketloom.operators.corpus import to_bag_of_words
from ticketloom.operators.topic_model import OUTLIER
from ticketloom.scaling.lookups import (
    remove_stop_words,
    join_lookup,
    lookup_array_items,
    explode_non_null,
)
from ticketloom.scaling.ranking import collect_in_rank_order, top_k_per_group
from ticketloom.scaling.sizing import repartition_if_small
from ticketloom.scaling.storage import materialize

OUTLIER_LABEL = "Outlier / Noise"

# Round scores before ranking so that floating-point summation order cannot affect tie-breaking.
RANKING_DECIMALS = 9


def with_ngrams(texts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add `tokens` to rows of `ticket_id` and `text`: the unigrams and bigrams after stop word removal."""
    tokenized = remove_stop_words(
        texts, words("text", min_length=2), stop_words, "tokens"
    )
    return tokenized.withColumn("tokens", concat("tokens", bigrams("tokens")))


def count_ngrams(texts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return each unigram and bigram with its length in words, total occurrences and document frequency."""
    term_frequencies = to_bag_of_words(with_ngrams(texts, stop_words)).select(
        inline(arrays_zip("terms", "counts"))
    )
    counts = term_frequencies.groupBy(col("terms").alias("term")).agg(
        F.sum("counts").alias("occurrences"), count("*").alias("tickets")
    )
    ngram_length = when(col("term").contains(" "), 2).otherwise(1).alias("words")
    return counts.select("term", ngram_length, "occurrences", "tickets")


class TopicDescriptions:
    """Builds topic keywords, representative documents and overviews from rows of `ticket_id`, `topic` and `text`.

    Term counts are computed once, on construction, and shared by all methods. Duplicate texts within a topic
    are deduplicated before tokenization and scoring.
    """

    def __init__(self, texts: DataFrame, stop_words: DataFrame):
        self._texts = texts.filter(col("topic").isNotNull()).select(
            "ticket_id", "topic", "text"
        )
        aggregations = F.min("ticket_id").alias("ticket_id"), count("*").alias("copies")
        self._distinct = materialize(
            repartition_if_small(
                self._texts.groupBy("topic", "text").agg(*aggregations), "ticket_id"
            )
        )
        self._tokenized = with_ngrams(self._distinct, stop_words)

        tokens = explode_non_null(self._tokenized, "tokens", "term", "topic", "copies")
        counts = tokens.groupBy("topic", "term").agg(F.sum("copies").alias("count"))
        counts = materialize(
            counts.withColumn(
                "overall", F.sum("count").over(Window.partitionBy("term"))
            )
        )
        lengths = counts.groupBy("topic").agg(F.sum("count").alias("length"))
        idf = log1p(lengths.agg(avg("length")).scalar() / col("overall"))
        self._terms = counts.withColumn("factor", idf)
        self._lengths = lengths

    def keywords(self, n: int = 10) -> DataFrame:
        """Return the top `n` terms per topic, ranked by c-TF-IDF `weight`."""
        weight = col("count") / col("length") * col("factor")
        weighted = join_lookup(self._terms, self._lengths, ["topic"]).select(
            "topic", "term", weight.alias("weight")
        )
        ranked = top_k_per_group(
            weighted, ["topic"], [F.round("weight", RANKING_DECIMALS).desc(), "term"], n
        )
        return ranked.select("topic", "rank", "term", "weight")

    def representatives(self, n: int = 3) -> DataFrame:
        """Return the top `n` tickets per topic by cosine `similarity` between the ticket and topic term vectors."""
        tf_idf = col("count") * col("factor")
        norms = self._terms.groupBy("topic").agg(
            sqrt(F.sum(tf_idf * tf_idf)).alias("norm")
        )
        entry = struct("factor", (tf_idf / col("norm")).alias("direction")).alias(
            "value"
        )
        term_lookup = join_lookup(self._terms, norms, ["topic"]).select(
            "topic", col("term").alias("key"), entry
        )

        tickets = lookup_array_items(
            to_bag_of_words(self._tokenized),
            "terms",
            term_lookup,
            "entries",
            group="topic",
        )
        tickets = tickets.withColumn(
            "vector", zip_with("counts", "entries.factor", lambda tf, idf: tf * idf)
        )
        similarity = safe_divide(
            dot("vector", "entries.direction"), norm("vector")
        ).alias("similarity")
        # Wrap the text in an array to make the join key null-safe.
        join_key = array("text").alias("_text")
        order = [F.round("similarity", RANKING_DECIMALS).desc(), "ticket_id"]
        ranked = top_k_per_group(
            tickets.select("topic", "ticket_id", join_key, "copies", similarity),
            ["topic"],
            order,
            n,
        )
        top_texts = materialize(ranked.drop("ticket_id", "rank"))
        scored = join_lookup(
            self._texts.select("*", join_key),
            top_texts,
            ["topic", "_text"],
            "inner",
            "copies",
        )
        return top_k_per_group(scored, ["topic"], order, n).select(
            "topic", "rank", "ticket_id", "text", "similarity"
        )

    def _listed_keywords(self, n: int) -> DataFrame:
        aggregations = collect_in_rank_order("term").alias(
            "terms"
        ), collect_in_rank_order("weight").alias("weights")
        return self.keywords(n).groupBy("topic").agg(*aggregations)

    def overview(self) -> DataFrame:
        """Return each topic's size, name, top ten terms with their weights, and three representative texts."""
        sizes = self._distinct.groupBy("topic").agg(F.sum("copies").alias("tickets"))
        top_docs = (
            self.representatives()
            .groupBy("topic")
            .agg(collect_in_rank_order("text").alias("representative_docs"))
        )
        return (
            sizes.join(top_docs, "topic")
            .join(self._listed_keywords(10), "topic", "left")
            .select(
                "topic",
                "tickets",
                concat_ws(
                    "_", col("topic").cast("string"), F.slice("terms", 1, 4)
                ).alias("name"),
                coalesce_empty("terms").alias("representation"),
                coalesce_empty("weights").alias("weights"),
                "representative_docs",
            )
        )

    def samples(self, n: int = 8) -> DataFrame:
        """Return each topic's label, top `n` keywords as a comma-separated string, and first `n` texts as `docs`."""
        first_texts = top_k_per_group(self._texts, ["topic"], ["ticket_id"], n)
        is_outlier = col("topic") == OUTLIER
        label = when(is_outlier, OUTLIER_LABEL).otherwise(
            or_default(get("terms", 0), "")
        )
        keywords = when(is_outlier, "").otherwise(concat_ws(", ", "terms"))
        return (
            first_texts.groupBy("topic")
            .agg(collect_in_rank_order("text").alias("docs"))
            .join(self._listed_keywords(n), "topic", "left")
            .select(
                "topic", label.alias("topic_label"), keywords.alias("keywords"), "docs"
            )
        )


def pivot_samples(samples: DataFrame, n: int = 8) -> DataFrame:
    """Pivot `docs` into the columns `doc_1` to `doc_n` for spreadsheet export, padding with empty strings."""
    doc_columns = {f"doc_{i + 1}": or_default(get("docs", i), "") for i in range(n)}
    return samples.withColumns(doc_columns).drop("docs")
