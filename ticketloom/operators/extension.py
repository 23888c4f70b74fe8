"""Describe newly learned topics and upsert them into existing catalogs.

`members` holds the tickets assigned to the new topics, with columns `ticket_id`, `topic`, `description` and
`embedding`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    struct,
    zeroifnull,
)

from ticketloom.functions.arrays import coalesce_empty
from ticketloom.functions.text import LETTERS
from ticketloom.scaling.lookups import join_lookup, explode_non_null
from ticketloom.scaling.ranking import (
    collect_in_rank_order,
    add_group_index,
    top_k_per_group,
)


def _distinct_words(text_col: str) -> Column:
    return array_distinct(regexp_extract_all(lower(text_col), lit(f"{LETTERS}+"), 0))


def samples(
    members: DataFrame, summaries: DataFrame, stop_words: DataFrame, n: int = 8
) -> DataFrame:
    """Return each topic's top `n` words by document frequency as `keywords` and its first `n` summaries as `docs`."""
    doc_freqs = (
        explode_non_null(members, _distinct_words("description"), "token", "topic")
        .groupBy("topic", "token")
        .count()
    )
    top_tokens = top_k_per_group(
        doc_freqs.join(stop_words, "token", "anti"),
        ["topic"],
        [desc("count"), "token"],
        n,
    )
    keywords = top_tokens.groupBy("topic").agg(
        collect_in_rank_order("token").alias("words")
    )
    first_summaries = top_k_per_group(summaries, ["topic"], ["ticket_id"], n)
    docs = first_summaries.groupBy("topic").agg(
        collect_in_rank_order("summary").alias("docs")
    )
    topics = (
        members.select("topic")
        .distinct()
        .join(keywords, "topic", "left")
        .join(docs, "topic", "left")
    )
    return topics.select(
        "topic",
        concat_ws(", ", "words").alias("keywords"),
        coalesce_empty("docs").alias("docs"),
    )


def embed_phrases_from_members(phrases: DataFrame, members: DataFrame) -> DataFrame:
    """Add each phrase's `embedding`: the mean over its topic's members, weighted by the number of words shared."""
    phrase_keys = ["topic", "position"]
    phrase_words = explode_non_null(
        phrases, _distinct_words("phrase"), "word", *phrase_keys
    )
    positions = phrase_words.groupBy("topic", "word").agg(
        collect_list("position").alias("positions")
    )
    occurrences = explode_non_null(
        members, _distinct_words("description"), "word", "topic", "embedding"
    )
    occurrences = join_lookup(
        occurrences, positions, ["topic", "word"], "inner"
    ).withColumn("position", explode("positions"))
    components = occurrences.select(
        *phrase_keys, posexplode("embedding").alias("rank", "number")
    )
    means = components.groupBy(*phrase_keys, "rank").agg(avg("number").alias("mean"))
    return phrases.join(
        means.groupBy(phrase_keys).agg(
            collect_in_rank_order("mean").alias("embedding")
        ),
        phrase_keys,
        "left",
    )


def to_catalog_entries(phrases: DataFrame) -> DataFrame:
    """Aggregate embedded phrases into one row per `topic` with an ordered `subtopics` array."""
    subtopics = collect_in_rank_order(struct("phrase", "embedding")).alias("subtopics")
    return phrases.withColumn("rank", col("position")).groupBy("topic").agg(subtopics)


def upsert_catalog_entries(
    catalog: DataFrame, entries: DataFrame, members: DataFrame
) -> DataFrame:
    """Replace the catalog rows for the topics in `members` with `entries`, numbered after the highest `entry_no`."""
    max_entry_no = zeroifnull(catalog.agg(F.max("entry_no")).scalar())
    numbered = add_group_index(entries, [], entries.columns, "entry_no")
    unchanged = catalog.join(
        members.select("topic").distinct(), "topic", "anti"
    ).select(catalog.columns)
    return unchanged.unionByName(
        numbered.withColumn("entry_no", col("entry_no") + max_entry_no + 1)
    )
