"""Routing and triage jobs for logged chats. If no model is given, replies are replayed from the log."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit, posexplode

from ticketloom.functions.replies import parse_chat_reply
from ticketloom.models import baselines
from ticketloom.models.interfaces import LanguageModel
from ticketloom.operators import conversations, routing, triage
from ticketloom.operators.budget import TokenBudget
from ticketloom.operators.calibration import Calibration, calibrate
from ticketloom.operators.candidates import with_ranked_candidates
from ticketloom.operators.density import count_neighbours
from ticketloom.operators.routing import (
    Router,
    deduplicate_requests,
    drop_blank_messages,
)
from ticketloom.operators.topic_model import MAX_MODEL_ELEMENTS, OUTLIER
from ticketloom.operators.topic_table import (
    Topics,
    extend_topics,
    fit_topic_centroids,
    load_topics,
)
from ticketloom.plans.desk import FIELD_PATTERNS
from ticketloom.plans.subtopics import read_subtopics
from ticketloom.scaling.storage import (
    exists,
    materialize,
    resolve_output_folder,
    run_concurrently,
)
from ticketloom.sources.tables import read_table
from ticketloom.streaming.outliers import pool_table

__all__ = [
    "assign_topics",
    "approx_confidence_quantiles",
    "evaluate_topic_router",
    "calibrate_topic_router",
    "rank_subtopics",
    "route_messages",
    "parse_chat_replies",
    "session_keys",
    "running_transcript",
    "draft_replies",
    "extract_fields",
    "triage_conversations",
    "triage_outcomes",
    "outlier_pool_density",
    "refit_on_outliers",
]


def read_topics(
    spark: SparkSession, data_dir: str, max_numbers: int = MAX_MODEL_ELEMENTS
) -> Topics:
    """Load the saved `topic_model` from `data_dir`, or fit one on the labelled tickets if none exists.

    Fitted centroids that exceed `max_numbers` elements are returned as a `TopicTable`.
    """
    if exists(spark, f"{data_dir}/topic_model"):
        return load_topics(spark, f"{data_dir}/topic_model")
    return fit_topic_centroids(
        read_table(spark, data_dir, "topic_tickets"), max_numbers
    )


def read_router(spark: SparkSession, data_dir: str) -> Router:
    """Build a router from the topics and both catalogs. A saved `calibration.parquet` sets the escalation threshold."""
    schemas = read_table(spark, data_dir, "field_schemas")
    router = Router(
        read_topics(spark, data_dir), read_subtopics(spark, data_dir), schemas
    )
    if exists(spark, calibration_path := f"{data_dir}/calibration.parquet"):
        return replace(
            router, min_confidence=Calibration.load(spark, calibration_path).min_cosine
        )
    return router


def logged_reply() -> Column:
    """Return the request's logged reply in the format that `replay_recorded` expects in the call context."""
    return array("reply").alias("recorded")


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_blank_messages(read_table(spark, data_dir, "chat_requests"))


def assign_topics(
    spark: SparkSession, data_dir: str, max_numbers: int = MAX_MODEL_ELEMENTS
) -> DataFrame:
    """Assign each chat message its nearest topic and a confidence score.

    Centroids of up to `max_numbers` elements are sent to every task. Larger models are joined via a centroid index.
    """
    assigned = read_topics(spark, data_dir, max_numbers).assign(
        _read_messages(spark, data_dir)
    )
    return deduplicate_requests(assigned.select("request_id", "topic", "confidence"))


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate routing confidence quantiles per topic, for tuning the escalation and outlier thresholds."""
    return routing.confidence_quantiles(
        assign_topics(spark, data_dir).filter(col("topic").isNotNull())
    )


def evaluate_topic_router(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the topic model and report correctly routed, misrouted and escalated tickets per threshold."""
    return routing.evaluate_thresholds(read_table(spark, data_dir, "topic_tickets"))


def calibrate_topic_router(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **limits: float
) -> DataFrame:
    """Calibrate routing confidence to the probability that the topic is correct, then score all chat messages.

    Writes `topic_model` and `calibration.parquet`. When placed in a data directory, they set the router's topics and
    escalation threshold. `limits` accepts the probability thresholds `escalate_below` and `outlier_below`.
    """
    router_dir = resolve_output_folder(spark, output_dir)
    tickets = read_table(spark, data_dir, "topic_tickets")
    topics = fit_topic_centroids(tickets)
    calibration = calibrate(routing.route_leave_one_out(tickets, topics), **limits)
    run_concurrently(
        spark,
        lambda: topics.save(spark, f"{router_dir}/topic_model"),
        lambda: calibration.save(spark, f"{router_dir}/calibration.parquet"),
    )
    return score_requests(read_table(spark, data_dir, "chat_requests"), router_dir)


def score_requests(requests: DataFrame, router_dir: str) -> DataFrame:
    """Return each message's topic and calibrated probability, using the artifacts saved by `calibrate_topic_router`."""
    spark = requests.sparkSession
    assigned = load_topics(spark, f"{router_dir}/topic_model").assign(
        drop_blank_messages(requests)
    )
    calibration = Calibration.load(spark, f"{router_dir}/calibration.parquet")
    scored = calibration.apply(
        deduplicate_requests(assigned.select("request_id", "topic", "confidence"))
    )
    return scored.withColumn(
        "min_confidence", lit(calibration.min_confidence).cast("double")
    )


def rank_subtopics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all candidate subtopics for each chat message, for reviewing routing and tuning its threshold."""
    assigned = read_topics(spark, data_dir).assign(_read_messages(spark, data_dir))
    ranked = with_ranked_candidates(assigned, read_subtopics(spark, data_dir)).select(
        "request_id", "topic", "ranked"
    )
    candidates = deduplicate_requests(ranked).select(
        "request_id", "topic", posexplode("ranked")
    )
    return candidates.selectExpr(
        "request_id",
        "pos + 1 AS rank",
        "topic",
        "col.phrase AS subtopic",
        "col.similarity",
    )


def route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each chat message independently to a topic, a subtopic and required fields, or escalate it."""
    routed = read_router(spark, data_dir).route(_read_messages(spark, data_dir))
    return deduplicate_requests(
        routed.select(
            "request_id", "topic", "confidence", "outcome", "subtopic", "user_fields"
        )
    )


def parse_chat_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the response and outcome from each logged reply, distinguishing missing JSON from malformed JSON."""
    replies = (
        read_table(spark, data_dir, "chat_requests")
        .select("request_id", "reply")
        .distinct()
    )
    return replies.withColumn("reply", parse_chat_reply("reply")).select(
        "request_id", "reply.*"
    )


def session_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a session key from each chat's opening message, and count the conversations that collide on it."""
    return conversations.session_collisions(
        read_table(spark, data_dir, "chat_requests")
    )


def running_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the transcript passed to the reply model for each user turn in the `conversations` table."""
    return conversations.running_transcripts(
        read_table(spark, data_dir, "conversations")
    )


def draft_replies(
    spark: SparkSession,
    data_dir: str,
    model: LanguageModel = baselines.ask_field_by_field,
    output_dir: str | None = None,
    budget: TokenBudget | None = None,
) -> DataFrame:
    """Draft the next reply to each routed request with a language model, using its fields and transcript.

    Saves `drafts`, including the errors of failed calls; rerunning with the same output directory retries those
    calls. If `budget` is set, a transcript that exceeds it is first summarized chunk by chunk.
    """
    routed = (
        read_router(spark, data_dir)
        .route(_read_messages(spark, data_dir))
        .filter(col("outcome") == "routed")
    )
    model_inputs = conversations.with_transcript(routed).select(
        "request_id", "user_fields", "transcript", "user_turns"
    )
    drafts = conversations.draft(
        deduplicate_requests(model_inputs),
        model,
        f"{resolve_output_folder(spark, output_dir)}/drafts",
        budget,
    )
    return drafts.drop("error", "error_detail")


def extract_fields(
    spark: SparkSession, data_dir: str, patterns: Mapping[str, str] = FIELD_PATTERNS
) -> DataFrame:
    """Extract required fields from user messages with `patterns` instead of a model, and list those still missing."""
    return conversations.collect_fields(
        read_router(spark, data_dir).route(_read_messages(spark, data_dir)), patterns
    )


def replay_chats(
    messages: DataFrame,
    router: Router,
    model: LanguageModel,
    rules: DataFrame,
    output_dir: str,
    budget: TokenBudget | None,
) -> DataFrame:
    """Triage embedded messages and return turns with priorities. Saves decisions and call errors under `output_dir`."""
    turns = conversations.first_sendings(
        triage.prepare_turns(messages, router, [logged_reply()])
    )
    return triage.with_priority(
        triage.replay(turns, model, f"{output_dir}/triaged_turns", budget=budget), rules
    )


def triage_conversations(
    spark: SparkSession,
    data_dir: str,
    model: LanguageModel = baselines.replay_recorded,
    output_dir: str | None = None,
    budget: TokenBudget | None = None,
) -> DataFrame:
    """Replay chats through the session rules: route once, reuse the route, reply, prioritize, and escalate if unmatched.

    Saves `triaged_turns` incrementally; its `error` column distinguishes a failed call from a reply without JSON.
    Rerunning with the same output directory skips saved calls. If `budget` is set, a chat that exceeds the model's
    context window is answered from summaries.
    """
    router = read_router(spark, data_dir)
    rules = read_table(spark, data_dir, "priority_rules")
    triaged = replay_chats(
        _read_messages(spark, data_dir),
        router,
        model,
        rules,
        resolve_output_folder(spark, output_dir),
        budget,
    )
    return triaged.select(
        "conv_id",
        "turn",
        "outcome",
        "topic",
        "subtopic",
        "reused",
        "response",
        "priority",
    )


def triage_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per subtopic the cases opened and solved, the turns taken, and the cases that ended with High priority."""
    return triage.case_outcomes(triage_conversations(spark, data_dir))


def _read_pool(
    spark: SparkSession, data_dir: str, topics: Topics, stream_dir: str | None
) -> DataFrame:
    if stream_dir:
        return pool_table(spark, stream_dir).read()
    opening_requests = routing.select_opening_requests(
        read_table(spark, data_dir, "chat_requests")
    )
    return deduplicate_requests(
        routing.find_unmatched_requests(opening_requests, topics)
    )


def outlier_pool_density(
    spark: SparkSession,
    data_dir: str,
    stream_dir: str | None = None,
    near: float = 0.6,
    probes: int | None = None,
) -> DataFrame:
    """Count the neighbours of each unmatched opening request, to distinguish recurring issues from one-offs.

    Neighbours have a cosine similarity of at least `near`. Uses the same outlier pool as `refit_on_outliers`.
    """
    pool = _read_pool(spark, data_dir, read_topics(spark, data_dir), stream_dir)
    neighbour_counts = count_neighbours(
        materialize(pool.select("request_id", "embedding")), "request_id", near, probes
    )
    return neighbour_counts.drop("embedding")


def cluster_outlier_pool(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    stream_dir: str | None,
    max_numbers: int = MAX_MODEL_ELEMENTS,
) -> DataFrame:
    """Return the pooled requests with their `new_topic`, and write the `refit_on_outliers` outputs to `output_dir`."""
    topics = read_topics(spark, data_dir, max_numbers)
    existing_ids = (
        read_table(spark, data_dir, "topic_tickets")
        .select("topic")
        .union(topics.to_frame(spark).select("topic"))
    )
    next_topic_id = (
        existing_ids.agg(greatest(F.max("topic"), lit(OUTLIER))).first()[0] + 1
    )
    clustered, new_topics = routing.fit_topics_from_pool(
        _read_pool(spark, data_dir, topics, stream_dir), next_topic_id
    )

    extended_topics = extend_topics(spark, topics, new_topics, max_numbers)
    pending_topics = new_topics.to_frame(spark).select(
        "topic", "tickets", lit(["subtopics", "field schemas"]).alias("needs")
    )
    remaining_pool = clustered.filter(col("new_topic") == OUTLIER).drop("new_topic")
    run_concurrently(
        spark,
        lambda: extended_topics.save(spark, f"{output_dir}/topic_model"),
        lambda: pending_topics.write.parquet(f"{output_dir}/new_topics.parquet"),
        lambda: remaining_pool.write.parquet(f"{output_dir}/remaining_pool.parquet"),
    )
    return clustered


def refit_on_outliers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream_dir: str | None = None,
) -> DataFrame:
    """Fit new topics on the opening requests that match no existing topic, and return each request's new topic.

    Reads requests from the pool that `stream_outlier_pool` maintains in `stream_dir` if given, else from the chat log.
    Writes the extended `topic_model`, `new_topics.parquet` (`extend_taxonomy` also generates their subtopics
    and field schemas), and the unclustered requests as `remaining_pool.parquet`. The model may be of any
    size, and is saved as a `TopicTable` once it is too large to send to every task.
    """
    return cluster_outlier_pool(
        spark, data_dir, resolve_output_folder(spark, output_dir), stream_dir
    ).select("request_id", "new_topic")
