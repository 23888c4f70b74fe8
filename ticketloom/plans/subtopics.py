"""Jobs that build the subtopic and field catalogs. Without a model, they replay the answers in `model_replies`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from ticketloom.functions.replies import (
    parse_field_reply,
    read_field_reply,
    read_subtopic_reply,
    parse_subtopic_reply,
)
from ticketloom.models.baselines import (
    hashing_encoder,
    replay_or_blank,
    replay_recorded,
)
from ticketloom.models.interfaces import Encoder, LanguageModel
from ticketloom.operators import subtopics
from ticketloom.operators.generation import (
    AnswerStore,
    RetryPolicy,
    generate,
    collect_recorded_attempts,
    with_recorded_attempts,
)
from ticketloom.plans.topics import describe_stored_topics
from ticketloom.scaling.storage import materialize, resolve_output_folder
from ticketloom.sources.catalogs import (
    read_subtopic_catalog,
    write_field_catalog,
    write_subtopic_catalog,
)
from ticketloom.sources.csv_files import save_csv
from ticketloom.sources.tables import read_table

__all__ = [
    "generate_subtopics",
    "match_subtopics",
    "match_generated_subtopics",
    "subtopic_examples",
    "induce_field_schemas",
    "parse_subtopic_replies",
    "parse_field_replies",
    "generate_with_retries",
]

# Recorded replies are fixed, so there is no need to back off between retries.
REPLAY_RETRIES = RetryPolicy(pause_seconds=0)


def read_subtopics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current subtopics with their embeddings."""
    return subtopics.get_current_subtopics(
        read_table(spark, data_dir, "subtopic_catalog")
    )


def _matched(spark: SparkSession, data_dir: str) -> DataFrame:
    tickets = read_table(spark, data_dir, "topic_tickets")
    return subtopics.match(tickets, read_subtopics(spark, data_dir)).drop("embedding")


def _read_distinct_replies(spark: SparkSession, data_dir: str, task: str) -> DataFrame:
    replies = read_table(spark, data_dir, "model_replies").filter(col("task") == task)
    return replies.select("prompt_id", "attempt", "topic", "reply").distinct()


def generate_subtopics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: LanguageModel | None = None,
    retries: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Have a language model name one to five subtopics per topic, and write them as `subtopics.json`."""
    samples = describe_stored_topics(spark, data_dir).samples()
    if model is None:
        samples = with_recorded_attempts(
            samples,
            read_table(spark, data_dir, "model_replies"),
            "subtopics",
            ["topic"],
        )
        model, retries = replay_or_blank, REPLAY_RETRIES
    generated = subtopics.name_subtopics(samples, model, retries)
    write_subtopic_catalog(
        subtopics.to_subtopic_catalog(generated),
        f"{resolve_output_folder(spark, output_dir)}/subtopics.json",
    )
    return generated


def match_subtopics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each ticket to the most similar subtopic within its topic, and write `matched_tickets.csv`."""
    saved = save_csv(
        _matched(spark, data_dir),
        f"{resolve_output_folder(spark, output_dir)}/matched_tickets.csv",
    )
    return saved.select("ticket_id", "topic", "matched_subtopic", "similarity")


def match_generated_subtopics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    catalog_dir: str | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Match tickets to model-generated subtopics by summary text, and write `matched_tickets.csv`.

    `catalog_dir` is the output folder of `generate_subtopics`. If it is omitted, that job runs first.
    """
    folder = resolve_output_folder(spark, output_dir)
    if not catalog_dir:
        generate_subtopics(spark, data_dir, folder)
    catalog = read_subtopic_catalog(spark, f"{catalog_dir or folder}/subtopics.json")
    tickets = read_table(spark, data_dir, "topic_tickets").drop("embedding")
    matched = subtopics.match_summaries(tickets, catalog, encoder or hashing_encoder())
    saved = save_csv(matched, f"{folder}/matched_tickets.csv")
    return saved.select("ticket_id", "topic", "matched_subtopic", "similarity")


def subtopic_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each subtopic's top three tickets by topic probability and format them as prompt examples."""
    return subtopics.examples(_matched(spark, data_dir))


def induce_field_schemas(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: LanguageModel | None = None,
    retries: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Infer each subtopic's required fields from solved examples with a language model, and write `fields.json`."""
    matched = materialize(
        _matched(spark, data_dir).drop("created", "summary", "cause", "category")
    )
    join_keys = ["topic", "subtopic"]
    groups = subtopics.count_group_tickets(matched).join(
        subtopics.examples(matched), join_keys
    )
    if model is None:
        groups = with_recorded_attempts(
            groups, read_table(spark, data_dir, "model_replies"), "fields", join_keys
        )
        model, retries = replay_recorded, REPLAY_RETRIES
    schemas = subtopics.derive_fields(groups, model, retries)
    write_field_catalog(
        subtopics.to_field_catalog(schemas),
        f"{resolve_output_folder(spark, output_dir)}/fields.json",
    )
    return subtopics.split_fields(schemas).select(
        *join_keys, "tickets", "user_fields", "system_fields", "attempts"
    )


def parse_subtopic_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every recorded subtopic reply and extract its phrases."""
    parsed = _read_distinct_replies(spark, data_dir, "subtopics").withColumn(
        "reply", parse_subtopic_reply("reply")
    )
    return parsed.select("prompt_id", "attempt", "topic", "reply.*")


def parse_field_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and validate every recorded field reply and extract its fields."""
    parsed = _read_distinct_replies(spark, data_dir, "fields").withColumn(
        "reply", parse_field_reply("reply")
    )
    return subtopics.split_fields(parsed.select("prompt_id", "attempt", "reply.*"))


def generate_with_retries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: LanguageModel = replay_recorded,
    retries: RetryPolicy = REPLAY_RETRIES,
) -> DataFrame:
    """Run every logged subtopic and field prompt through an unreliable model, and save the results to `answers`.

    The log has no prompt text, so the model receives the prompt ID. A prompt that fails every attempt gets an empty
    answer. Results are saved in batches, and a rerun with the same folder reuses them without calling the model.
    """
    parsers = {"subtopics": read_subtopic_reply, "fields": read_field_reply}

    def is_valid(answer: str, context: dict) -> bool:
        return parsers[context["task"]](answer)[0] == "ok"

    def generate_answers(prompts: DataFrame) -> DataFrame:
        return generate(
            prompts,
            col("prompt_id").cast("string"),
            model,
            subtopics.FIELD_SETTINGS,
            retries,
            is_valid,
        )

    schema = "prompt_id bigint, task string, attempts int, answer string, error string, error_detail string"
    folder = f"{resolve_output_folder(spark, output_dir)}/answers"
    store = AnswerStore(
        spark, folder, schema, ["prompt_id", "task"], failures_are_final=True
    )
    replies = read_table(spark, data_dir, "model_replies").filter(
        col("task").isin(*parsers)
    )
    store.complete(
        collect_recorded_attempts(replies, ["task"], retries.attempts), generate_answers
    )
    fallback = when(col("task") == "subtopics", "[]").otherwise("{}")
    return (
        store.read()
        .withColumn("answer", coalesce("answer", fallback))
        .drop("error_detail")
    )
