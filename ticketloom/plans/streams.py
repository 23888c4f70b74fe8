"""Streaming jobs that read a table's files incrementally.

Each job processes the available files and returns its output table. Rerunning with the same
`output_dir` resumes from the last checkpoint. A backlog is processed in micro-batches of a configurable size,
so an interruption loses at most one batch of work.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ticketloom.models.baselines import replay_recorded
from ticketloom.models.interfaces import LanguageModel
from ticketloom.operators.budget import TokenBudget
from ticketloom.plans.chat import logged_reply, read_router, read_topics
from ticketloom.scaling.storage import resolve_output_folder
from ticketloom.sources.tables import read_table, stream_table
from ticketloom.streaming.idle import stream_idle_requests
from ticketloom.streaming.outliers import follow_outliers
from ticketloom.streaming.tickets import stream_clean_tickets, follow_priority_volume
from ticketloom.streaming.triage import REQUESTS_PER_BATCH, StateExpiry, StreamingTriage

__all__ = [
    "stream_priority_volume",
    "stream_enrich_tickets",
    "stream_outlier_pool",
    "stream_idle_conversations",
    "triage_stream",
    "triage_expiring_stream",
]

FILES_PER_BATCH = 256


def stream_priority_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score incoming tickets and incrementally update the daily counts per priority."""
    tickets = stream_table(spark, data_dir, "topic_tickets", files_per_batch)
    rules = read_table(spark, data_dir, "priority_rules")
    return follow_priority_volume(
        tickets, rules, resolve_output_folder(spark, output_dir)
    )


def stream_enrich_tickets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the clean ticket table by joining incoming tickets to their summaries and deduplicating them."""
    tickets = stream_table(spark, data_dir, "tickets", files_per_batch)
    return stream_clean_tickets(
        tickets,
        read_table(spark, data_dir, "summaries"),
        resolve_output_folder(spark, output_dir),
    )


def stream_outlier_pool(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Collect first-turn requests that match no known topic, and signal when there are enough to retrain."""
    requests = stream_table(spark, data_dir, "chat_requests", files_per_batch)
    outlier_pool = follow_outliers(
        requests, read_topics(spark, data_dir), resolve_output_folder(spark, output_dir)
    )
    return outlier_pool.drop("embedding")


def stream_idle_conversations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Detect unresolved conversations that are idle for 30 minutes, so that a person can follow up."""
    requests = stream_table(spark, data_dir, "chat_requests", files_per_batch)
    return stream_idle_requests(requests, resolve_output_folder(spark, output_dir))


def triage_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: LanguageModel = replay_recorded,
    requests_per_batch: int = REQUESTS_PER_BATCH,
    expiry: StateExpiry | None = None,
    budget: TokenBudget | None = None,
) -> DataFrame:
    """Triage incoming chat requests, keeping each conversation's route in state until its case is solved.

    The backlog is processed in `request_id` ranges, so results do not depend on file layout or batch size.
    If `budget` is set, a conversation that exceeds the model's context window is answered from condensed notes.
    """
    router = read_router(spark, data_dir)
    rules = read_table(spark, data_dir, "priority_rules")
    triage = StreamingTriage(
        router,
        model,
        rules,
        resolve_output_folder(spark, output_dir),
        [logged_reply()],
        expiry,
        budget,
    )
    results = triage.work_off(
        stream_table(spark, data_dir, "chat_requests"), requests_per_batch
    )
    return results.drop("response", "user_fields", "error")


def triage_expiring_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    idle_minutes: float = 30,
    lateness_hours: float = 24,
    **options: object,
) -> DataFrame:
    """Triage chat requests with bounded state: idle conversations are reset and old request IDs are evicted.

    Requests more than `lateness_hours` late are recorded under `overdue`. `options` are passed to `triage_stream`.
    """
    expiry = StateExpiry(
        timedelta(minutes=idle_minutes), timedelta(hours=lateness_hours)
    )
    return triage_stream(spark, data_dir, output_dir, expiry=expiry, **options)
