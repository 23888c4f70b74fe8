"""Jobs that summarize tickets with a language model and join the summaries with ticket metadata."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.functions.cleaning import clean_summary, classify_summary
from ticketloom.models import baselines
from ticketloom.models.interfaces import LanguageModel
from ticketloom.operators.budget import TokenBudget
from ticketloom.operators.enrichment import enrich, enrichment_fates
from ticketloom.operators.summaries import SummaryStore, summarize, with_summaries
from ticketloom.scaling.storage import materialize, resolve_output_folder
from ticketloom.sources.csv_files import save_csv, write_csv
from ticketloom.sources.tables import read_repartitioned, read_table

__all__ = [
    "summarize_tickets",
    "summarize_long_threads",
    "clean_model_summaries",
    "resume_summaries",
    "enrich_summaries",
    "enrichment_losses",
]


def summarize_tickets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: LanguageModel = baselines.first_sentence,
    store_dir: str | None = None,
    budget: TokenBudget | None = None,
) -> DataFrame:
    """Reduce every ticket to one actionable sentence, and write the result as `ticket_summaries.csv`.

    Answers and failures are saved as they come, in `store_dir` or else the output's `summary_store`. A run that
    finds a store asks only for what it lacks, the failed calls included. No prompt exceeds a given `budget`.
    """
    folder = resolve_output_folder(spark, output_dir)
    tickets = read_repartitioned(spark, data_dir, "tickets").select(
        "ticket_id", "description"
    )
    store = SummaryStore(spark, store_dir or f"{folder}/summary_store")
    return save_csv(
        summarize(tickets, model, store, budget), f"{folder}/ticket_summaries.csv"
    )


def summarize_long_threads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: LanguageModel = baselines.longest_words,
    budget: TokenBudget = TokenBudget(),
    store_dir: str | None = None,
) -> DataFrame:
    """Summarize tickets of any length, splitting long ones to fit the context window and merging the chunk summaries.

    Also returns each ticket's chunk summaries and number of rounds. Writes `thread_summaries.csv` and resumes like
    `summarize_tickets`, skipping chunks that are already saved.
    """
    folder = resolve_output_folder(spark, output_dir)
    tickets = read_repartitioned(spark, data_dir, "tickets").select(
        "ticket_id", "description"
    )
    store = SummaryStore(spark, store_dir or f"{folder}/summary_store")
    store.complete(tickets, model, budget=budget)
    summarized = materialize(
        with_summaries(tickets, store, ["part_answers", "rounds"]).drop("description")
    )
    write_csv(
        summarized.select("ticket_id", "summary"), f"{folder}/thread_summaries.csv"
    )
    return summarized


def clean_model_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean stored raw summaries: reject conversational replies and strip hallucinated follow-on tickets."""
    verdict = classify_summary("summary").alias("verdict")
    cleaned = clean_summary("summary").alias("cleaned")
    return read_table(spark, data_dir, "summaries").select(
        "summary_id", verdict, cleaned
    )


def resume_summaries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: LanguageModel = baselines.opening_words,
) -> DataFrame:
    """Update `summary_store`, calling the model only for descriptions that have no stored summary."""
    store = SummaryStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/summary_store"
    )
    store.start_from(read_table(spark, data_dir, "summaries"))
    store.complete(read_table(spark, data_dir, "tickets"), model)
    return store.read()


def enrich_summaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join summaries with tickets, deduplicate by description, and write `enriched_summaries.csv`."""
    enriched = enrich(
        read_table(spark, data_dir, "summaries"), read_table(spark, data_dir, "tickets")
    )
    return save_csv(
        enriched, f"{resolve_output_folder(spark, output_dir)}/enriched_summaries.csv"
    )


def enrichment_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tickets kept or dropped during enrichment, by category and reason."""
    return enrichment_fates(
        read_table(spark, data_dir, "summaries"), read_table(spark, data_dir, "tickets")
    )
