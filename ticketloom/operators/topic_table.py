"""Topic models too large for one task: centroids stay in a DataFrame, and rows are shuffled to nearby index blocks."""

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    least,
    lit,
    struct,
    when,
    zip_with,
)

from ticketloom.functions.arrays import let
from ticketloom.functions.text import digest
from ticketloom.functions.vectors import cosine, norm
from ticketloom.operators.cosine_index import TILE_POINTS, CosineIndex
from ticketloom.operators.topic_model import (
    MAX_MODEL_ELEMENTS,
    OUTLIER,
    TopicModel,
    compute_centroid_components,
    model_from_components,
)
from ticketloom.scaling.lookups import join_lookup
from ticketloom.scaling.ranking import collect_in_rank_order
from ticketloom.scaling.sizing import collect_bounded
from ticketloom.scaling.storage import (
    materialize_and_clean_up,
    materialize,
    scope_runner,
)


@dataclass(frozen=True, eq=False)
class TopicTable:
    """Distributed equivalent of `TopicModel`, backed by a materialized table of `topic`, `tickets` and `centre`.

    It requires joins, so it can be applied to micro-batches but not directly to a stream. The index is built lazily
    and outlives the micro-batch that first uses it.
    """

    centres: DataFrame
    tile_points: int = TILE_POINTS
    _in_own_scope: Callable = field(
        default_factory=scope_runner, init=False, repr=False
    )

    @cached_property
    def _index(self) -> CosineIndex:
        points = self.centres.selectExpr(
            "topic AS key", "centre AS embedding", "tickets AS weight", "1D AS near"
        )
        return self._in_own_scope(CosineIndex.build, points, self.tile_points)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the `topic` nearest to each row's `embedding`, with the cosine similarity as `confidence`."""
        matched = self._with_nearest(df, lit(OUTLIER))
        return matched.withColumns(
            {"topic": col("_best.nearest"), "confidence": col("_best.cosine")}
        ).drop("_best")

    def assign_left_out(self, tickets: DataFrame) -> DataFrame:
        """Add the leave-one-out `predicted` topic and `confidence` to the tickets the centroids were fitted on."""
        centroids = self.centres.filter("tickets > 1").select(
            "topic", col("tickets").alias("_size"), "centre"
        )
        leave_one_out_sum = zip_with(
            "centre", "embedding", lambda mean, x: mean * col("_size") - x
        )

        def safe_cosine(vector: Column) -> Column:
            # If all other embeddings are zero, only floating-point error remains, which must be treated as zero.
            return when(
                norm(vector) > 1e-9 * norm("embedding"), cosine("embedding", vector)
            ).otherwise(0.0)

        def build_candidate(topic_col: str, confidence: Column) -> Column:
            fields = (
                (-F.round(confidence, 12)).alias("lag"),
                col(topic_col).alias("predicted"),
                confidence.alias("value"),
            )
            return when(confidence.isNotNull(), struct(*fields))

        candidates = join_lookup(
            self._with_nearest(tickets, col("topic")),
            centroids,
            ["topic"],
            frequency="_size",
        )
        candidates = candidates.withColumn(
            "_own", when(col("centre").isNotNull(), let(leave_one_out_sum, safe_cosine))
        )
        best = least(
            build_candidate("topic", col("_own")),
            build_candidate("_best.nearest", col("_best.cosine")),
        )
        columns = best["predicted"].alias("predicted"), coalesce(
            best["value"], lit(0.0)
        ).alias("confidence")
        return candidates.select(*tickets.columns, *columns)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the centroids as a DataFrame of `topic`, `tickets` and `centre`."""
        return self.centres

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the centroids to a new directory as Parquet."""
        self.centres.write.parquet(path)

    def _with_nearest(self, df: DataFrame, excluded_topic: Column) -> DataFrame:
        """Add `_best`: the `nearest` topic other than `excluded_topic`, and its `cosine`. Queries are deduplicated."""
        query = struct("embedding", excluded_topic.cast("bigint").alias("barred"))
        index = self._index
        keyed = df.withColumn("_key", digest(query.cast("string")))

        def search() -> DataFrame:
            deduplicated = keyed.groupBy("_key").agg(
                first(query).alias("asked"), count("*").alias("_copies")
            )
            queries = materialize(
                deduplicated.select(col("_key").alias("key"), "asked.*", "_copies")
            )
            neighbours = index.nearest(queries).join(
                queries.select("key", "_copies"), "key"
            )
            return neighbours.select(
                col("key").alias("_key"),
                "_copies",
                struct("nearest", "cosine").alias("_best"),
            )

        matches = materialize_and_clean_up(df.sparkSession, search)
        return join_lookup(keyed, matches, ["_key"], frequency="_copies").drop(
            "_key", "_copies"
        )


Topics = TopicModel | TopicTable


def fit_topic_centroids(
    tickets: DataFrame, max_numbers: int = MAX_MODEL_ELEMENTS
) -> Topics:
    """Fit centroids like `fit_centroids`, but return a `TopicTable` if they exceed `max_numbers` elements."""
    components = compute_centroid_components(tickets)
    if (collected := collect_bounded(components, max_numbers)) is not None:
        return model_from_components(collected)
    aggregations = F.max("tickets").alias("tickets"), collect_in_rank_order(
        "mean"
    ).alias("centre")
    return TopicTable(
        materialize(
            components.withColumnRenamed("place", "rank")
            .groupBy("topic")
            .agg(*aggregations)
        )
    )


def extend_topics(
    spark: SparkSession,
    topics: Topics,
    new_topics: TopicModel,
    max_numbers: int = MAX_MODEL_ELEMENTS,
) -> Topics:
    """Append `new_topics`, preserving IDs. Return a `TopicTable` if the centroids exceed `max_numbers` elements.

    `TopicTable` does not support `emphasis` or `min_cosine`, so a model that sets either remains a `TopicModel`.
    """
    if isinstance(topics, TopicModel):
        uses_defaults = topics.emphasis is None and topics.min_cosine == -np.inf
        if (
            not uses_defaults
            or topics.centres.size + new_topics.centres.size <= max_numbers
        ):
            models = [model for model in (topics, new_topics) if len(model.topics)] or [
                topics
            ]
            field_names = "topics", "sizes", "centres"
            return replace(
                topics,
                **{
                    name: np.concatenate([getattr(model, name) for model in models])
                    for name in field_names
                },
            )
    return TopicTable(
        materialize(topics.to_frame(spark).unionByName(new_topics.to_frame(spark)))
    )


def load_topics(spark: SparkSession, path: str) -> Topics:
    """Load a saved `TopicModel` or `TopicTable`."""
    saved_df = spark.read.parquet(path)
    return (
        TopicTable(saved_df)
        if "centre" in saved_df.columns
        else TopicModel.load(spark, path)
    )
