"""Route chat messages to a topic, a subtopic and the fields to ask for, or escalate them to a human agent."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    coalesce,
    col,
    count,
    exists,
    explode,
    get,
    inline,
    lit,
    percentile_approx,
    size,
    struct,
    try_divide,
    when,
)

from ticketloom.functions.arrays import coalesce_empty
from ticketloom.functions.text import has_text, or_default
from ticketloom.operators.candidates import with_ranked_candidates
from ticketloom.operators.clustering import fit_dense_groups
from ticketloom.operators.subtopics import with_schemas
from ticketloom.operators.topic_model import TopicModel, fit_centroids
from ticketloom.operators.topic_table import Topics, fit_topic_centroids
from ticketloom.scaling.storage import materialize

NO_SCHEMA = "N/A"
POOL_CONFIDENCE_THRESHOLD = 0.25
REFIT_POOL_SIZE = 50


def drop_blank_messages(requests: DataFrame) -> DataFrame:
    """Drop requests whose message is null or blank."""
    return requests.filter(has_text("message"))


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by `request_id`. Redelivered requests are identical, so any copy can be kept."""
    return requests.dropDuplicates(["request_id"])


@dataclass(frozen=True)
class Router:
    """Routes requests using a topic model, embedded subtopics, their field schemas and two escalation thresholds.

    If `decimals` is set, cosine similarities to subtopics are rounded so that near ties go to the earlier subtopic.
    """

    model: Topics
    subtopics: DataFrame
    schemas: DataFrame
    min_confidence: float = 0.1
    min_similarity: float = 0.3
    decimals: int | None = None

    def route(self, requests: DataFrame) -> DataFrame:
        """Add `topic`, `confidence`, `similarity`, `outcome`, `subtopic` and `user_fields` to embedded rows.

        The outcome is 'unknown_topic', 'unknown_subtopic' or 'routed'. A routed request gets the closest subtopic
        that has a schema, or 'N/A' if there is none. Rows are routed independently, so streaming input is supported.
        """
        candidates = with_schemas(self.subtopics, self.schemas).drop("system_fields")
        ranked = with_ranked_candidates(
            self.model.assign(requests), candidates, decimals=self.decimals
        )
        similarity = when(
            col("confidence") >= self.min_confidence, get("ranked", 0)["similarity"]
        )
        outcome = (
            when(col("confidence") < self.min_confidence, "unknown_topic")
            .when(similarity < self.min_similarity, "unknown_subtopic")
            .otherwise("routed")
        )
        best_candidate = get(
            F.filter("ranked", lambda candidate: candidate["has_schema"]), 0
        )
        is_routed = col("outcome") == "routed"
        route_columns = {
            "subtopic": when(
                is_routed, or_default(best_candidate["phrase"], NO_SCHEMA)
            ),
            "user_fields": when(
                is_routed, coalesce_empty(best_candidate["user_fields"])
            ),
        }
        return (
            ranked.withColumns({"similarity": similarity, "outcome": outcome})
            .withColumns(route_columns)
            .drop("ranked")
        )


def confidence_quantiles(
    assigned: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90),
    accuracy: int = 2_000,
) -> DataFrame:
    """Return each topic's request count and confidence percentiles, with relative rank error up to 1 / `accuracy`."""
    quantiles = percentile_approx(
        "confidence", [percentile / 100 for percentile in percentiles], accuracy
    )
    by_topic = assigned.groupBy("topic").agg(
        count("*").alias("requests"), quantiles.alias("confidence")
    )
    pairs = arrays_zip(lit(list(percentiles)).alias("percent"), "confidence")
    return by_topic.select("topic", "requests", inline(pairs)).select(
        "topic", "percent", "requests", "confidence"
    )


def route_leave_one_out(tickets: DataFrame, topics: Topics) -> DataFrame:
    """Route each ticket that has a `topic` and an `embedding`, excluding its own contribution to `topics`."""
    return topics.assign_left_out(
        tickets.dropna(subset=["topic", "embedding"]).select("topic", "embedding")
    )


def evaluate_thresholds(
    tickets: DataFrame, thresholds_pct: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Count the labelled tickets that would be routed correctly, misrouted or escalated at each confidence threshold.

    Tickets are routed with leave-one-out centroids, so the counts reflect performance on unseen tickets.
    """
    predictions = route_leave_one_out(tickets, fit_topic_centroids(tickets))
    is_known = col("topic") >= 0
    is_correct = col("predicted") == col("topic")
    kind = when(~is_known, "outlier").when(is_correct, "right").otherwise("wrong")
    thresholds = lit(list(thresholds_pct))
    max_threshold_met = array_max(
        F.filter(thresholds, lambda percent: col("confidence") >= percent / 100)
    )
    histogram = predictions.groupBy(
        kind.alias("kind"), max_threshold_met.alias("passed")
    ).count()
    histogram = histogram.unionByName(
        tickets.sparkSession.range(0, 1, 1, 1).toDF("count"), allowMissingColumns=True
    )

    def count_tickets(routed: bool, *kinds: str) -> Column:
        is_routed = coalesce(col("passed") >= col("threshold_pct"), lit(False))
        return F.sum(
            when(
                (is_routed == routed) & col("kind").isin(*kinds), col("count")
            ).otherwise(0)
        )

    return (
        histogram.withColumn("threshold_pct", explode(thresholds))
        .groupBy("threshold_pct")
        .agg(
            count_tickets(True, "right").alias("routed_right"),
            count_tickets(True, "wrong").alias("routed_wrong"),
            count_tickets(False, "right", "wrong").alias("known_escalated"),
            count_tickets(True, "outlier").alias("outliers_routed"),
            count_tickets(False, "outlier").alias("outliers_escalated"),
            try_divide(
                count_tickets(True, "right"),
                count_tickets(True, "right", "wrong", "outlier"),
            ).alias("precision"),
        )
    )


def select_opening_requests(requests: DataFrame) -> DataFrame:
    """Select `request_id`, `conv_id`, `message` and `embedding` from non-blank requests with no prior history."""
    opening_requests = drop_blank_messages(requests).filter(
        size(coalesce_empty("history")) == 0
    )
    return opening_requests.select("request_id", "conv_id", "message", "embedding")


def find_unmatched_requests(
    requests: DataFrame, topics: Topics, threshold: float = POOL_CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Return the requests whose nearest `topic` has a `confidence` below `threshold`."""
    return topics.assign(requests).filter(col("confidence") < threshold)


def fit_topics_from_pool(
    pool: DataFrame, first_topic_id: int, min_requests: int = REFIT_POOL_SIZE
) -> tuple[DataFrame, TopicModel]:
    """Cluster the pool and return it with a `new_topic` column (-1 for outliers), along with the new topic model.

    New topics are numbered from `first_topic_id`, and each centroid is the mean of its members. A pool with fewer
    than `min_requests` requests produces no topics.
    """
    pool = materialize(pool)
    is_eligible = exists("embedding", lambda x: x != 0) & lit(
        pool.count() >= min_requests
    )
    points = pool.filter(is_eligible).select(
        col("request_id").alias("key"), "embedding", lit(1).alias("weight")
    )
    assigned = fit_dense_groups(points, first_topic_id).assign(
        pool.select(struct("*").alias("request"), "embedding")
    )
    clustered = materialize(
        assigned.select("request.*", col("topic").alias("new_topic"))
    )
    return clustered, fit_centroids(clustered.withColumn("topic", col("new_topic")))
