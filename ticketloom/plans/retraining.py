"""Final retraining stage: generate subtopics and required fields for topics learned from unmatched chats."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ticketloom.functions.cleaning import is_usable_summary
from ticketloom.models import baselines
from ticketloom.models.interfaces import Encoder, LanguageModel
from ticketloom.operators import extension, subtopics
from ticketloom.operators.generation import RetryPolicy
from ticketloom.operators.routing import (
    Router,
    deduplicate_requests,
    drop_blank_messages,
)
from ticketloom.operators.summaries import SummaryStore, summarize
from ticketloom.operators.topic_model import MAX_MODEL_ELEMENTS, OUTLIER
from ticketloom.operators.topic_table import load_topics
from ticketloom.operators.topic_terms import RANKING_DECIMALS
from ticketloom.plans.chat import cluster_outlier_pool
from ticketloom.scaling.storage import materialize, resolve_output_folder, save_table
from ticketloom.sources.tables import read_stop_words, read_table

__all__ = ["extend_taxonomy"]


@dataclass(frozen=True)
class ExtensionModels:
    """Models used to describe new topics. Each defaults to an offline baseline.

    `encoder` must be the encoder that produced the request embeddings. If it is omitted, a phrase's embedding is the
    mean embedding of the topic's requests that contain its words.
    """

    summarizer: LanguageModel = baselines.first_sentence
    subtopic_namer: LanguageModel = baselines.leading_keywords
    encoder: Encoder | None = None
    field_finder: LanguageModel = baselines.ask_for_details
    retries: RetryPolicy = RetryPolicy()


def extend_taxonomy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream_dir: str | None = None,
    models: ExtensionModels = ExtensionModels(),
    max_numbers: int = MAX_MODEL_ELEMENTS,
) -> DataFrame:
    """Learn new topics from the outlier pool, generate their subtopics and fields, and reroute all chat messages.

    Writes `subtopic_catalog.parquet` and `field_schemas.parquet` in addition to the outputs of `refit_on_outliers`.
    Existing topics are unchanged and trigger no model calls. `new_topic` is null for requests outside the pool.
    If the centroids grow beyond `max_numbers` elements in total, they are stored and searched as a table.
    """
    folder = resolve_output_folder(spark, output_dir)
    outlier_pool = cluster_outlier_pool(
        spark, data_dir, folder, stream_dir, max_numbers
    )
    members = outlier_pool.filter(col("new_topic") != OUTLIER).selectExpr(
        "request_id AS ticket_id",
        "new_topic AS topic",
        "message AS description",
        "embedding",
    )
    phrases = _generate_subtopics(
        members, read_stop_words(spark, data_dir), folder, models
    )

    def upsert_and_save(table_name: str, entries: DataFrame) -> DataFrame:
        existing = read_table(spark, data_dir, table_name)
        return save_table(
            extension.upsert_catalog_entries(existing, entries, members),
            f"{folder}/{table_name}.parquet",
        )

    catalog = upsert_and_save("subtopic_catalog", extension.to_catalog_entries(phrases))
    schemas = upsert_and_save(
        "field_schemas", _derive_schemas(members, phrases, models)
    )
    topics = load_topics(spark, f"{folder}/topic_model")
    router = Router(
        topics,
        subtopics.get_current_subtopics(catalog),
        schemas,
        decimals=RANKING_DECIMALS,
    )
    routed = router.route(
        drop_blank_messages(read_table(spark, data_dir, "chat_requests"))
    )
    routes = deduplicate_requests(
        routed.select(
            "request_id", "topic", "confidence", "outcome", "subtopic", "user_fields"
        )
    )
    return outlier_pool.select("request_id", "new_topic").join(
        routes, "request_id", "right"
    )


def _generate_subtopics(
    members: DataFrame, stop_words: DataFrame, folder: str, models: ExtensionModels
) -> DataFrame:
    """Generate subtopics from the keywords and summaries of the new topics, and return them with embeddings."""
    store = SummaryStore(members.sparkSession, f"{folder}/summary_store")
    summaries = summarize(members.drop("embedding"), models.summarizer, store).filter(
        is_usable_summary("summary")
    )
    samples = extension.samples(members, summaries, stop_words)
    catalog = subtopics.to_subtopic_catalog(
        subtopics.name_subtopics(samples, models.subtopic_namer, models.retries)
    )
    if models.encoder:
        return subtopics.embed_subtopics(catalog, models.encoder)
    return materialize(
        extension.embed_phrases_from_members(
            subtopics.get_current_subtopics(catalog), members
        )
    )


def _derive_schemas(
    members: DataFrame, phrases: DataFrame, models: ExtensionModels
) -> DataFrame:
    """Derive each phrase's required fields from its most similar members, skipping phrases with no matched member."""
    matched = subtopics.match(
        members.withColumn("summary", col("description")),
        phrases,
        decimals=RANKING_DECIMALS,
    )
    ticket_columns = {"topic_probability": col("similarity"), "comments": lit("")}
    examples = subtopics.examples(
        matched.dropna(subset="similarity").withColumns(ticket_columns)
    )
    schemas = subtopics.derive_fields(examples, models.field_finder, models.retries)
    return schemas.select("topic", "subtopic", "required_fields")
