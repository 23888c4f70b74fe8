"""Streaming aggregations over tickets. No watermark is set, so late tickets are always counted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, to_date

from ticketloom.operators import priority
from ticketloom.operators.enrichment import METADATA, enrichable, usable_summaries
from ticketloom.scaling.storage import materialize
from ticketloom.streaming.batches import BatchTable, run_stream

DAILY_VOLUME_SCHEMA = "day date, priority string, tickets bigint, top_score bigint"
CLEAN_TICKETS_SCHEMA = """
    description string, summary string, ticket_id bigint, cause string, category string, tickets bigint,
    last_created timestamp_ntz"""


def follow_priority_volume(
    tickets: DataFrame,
    rules: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain and return a table of the ticket count and maximum score per day and priority."""
    table = BatchTable(
        tickets.sparkSession,
        f"{folder}/daily_volume",
        DAILY_VOLUME_SCHEMA,
        ["day", "priority"],
    )
    scored = priority.score(tickets.filter(col("created").isNotNull()), rules)
    daily_volume = scored.groupBy(to_date("created").alias("day"), "priority").agg(
        count("*").alias("tickets"),
        F.max(col("keyword_score") + col("topic_score")).alias("top_score"),
    )
    run_stream(
        daily_volume,
        lambda changed, batch_id: table.commit(batch_id, changed),
        folder,
        trigger_interval,
    )
    return table.read()


def stream_clean_tickets(
    tickets: DataFrame,
    summaries: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain and return a table of the first ticket, count and latest creation time per summarised description."""
    table = BatchTable(
        tickets.sparkSession,
        f"{folder}/clean_tickets",
        CLEAN_TICKETS_SCHEMA,
        ["description"],
    )
    valid_summaries = materialize(usable_summaries(summaries))
    deduplicated = (
        enrichable(tickets)
        .groupBy("description")
        .agg(
            F.min(struct("ticket_id", *METADATA)).alias("first"),
            count("*").alias("tickets"),
            F.max("created").alias("last_created"),
        )
    )

    def upsert_batch(changed: DataFrame, batch_id: int) -> None:
        table.commit(
            batch_id,
            changed.select("*", "first.*").join(valid_summaries, "description"),
        )

    run_stream(deduplicated, upsert_batch, folder, trigger_interval)
    return table.read()
