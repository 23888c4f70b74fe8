"""A nearest-centroid topic model: fit centroids from labelled embeddings, assign rows to topics, and refine them."""

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, exists, lit, posexplode

from ticketloom.functions.batches import batch_udf
from ticketloom.functions.vectors import (
    Entries,
    NearestNeighbourIndex,
    chunk_slices,
    from_matrix,
    argmax_with_score,
    to_matrix,
    normalize_rows,
    vector_chunk_slices,
)
from ticketloom.models.interfaces import Encoder
from ticketloom.operators.inference import embed
from ticketloom.operators.point_blocks import PointBlocks
from ticketloom.scaling.partial_sums import PartialSums
from ticketloom.scaling.sizing import collect_bounded
from ticketloom.scaling.storage import materialize

OUTLIER = -1

# The model is serialized to every task, so cap the number of elements in the centroid matrix (64 MB).
MAX_MODEL_ELEMENTS = 8_000_000


@dataclass(frozen=True, eq=False)
class TopicModel:
    """Topic ids, row counts and centroids, with one row of `centres` per topic.

    A vector is assigned to the centroid with the highest cosine similarity (the first on ties), or is an outlier if
    that similarity is below `min_cosine`. `emphasis` holds optional per-dimension weights applied before comparison.
    """

    topics: np.ndarray
    sizes: np.ndarray
    centres: np.ndarray
    min_cosine: float = -np.inf
    emphasis: np.ndarray | None = None

    def __post_init__(self):
        if self.centres.size > MAX_MODEL_ELEMENTS:
            raise ValueError(
                f"A topic model may hold {MAX_MODEL_ELEMENTS} numbers at most."
            )

    @cached_property
    def directions(self) -> np.ndarray:
        """The L2-normalized centroids."""
        return normalize_rows(self.centres)

    def vectors(self, embeddings: pa.Array) -> np.ndarray:
        """Convert Arrow embeddings to a dense matrix in the centroids' feature space."""
        return self.entries(embeddings).to_matrix()

    def entries(self, embeddings: pa.Array) -> Entries:
        """Convert Arrow embeddings to sparse entries in the centroids' feature space."""
        unweighted = Entries.of(embeddings, self.centres.shape[1])
        if self.emphasis is None:
            return unweighted
        weighted = unweighted.with_values(
            unweighted.values * self.emphasis[unweighted.columns]
        ).unit()
        # Quantize to multiples of 2**-12 so that sums are exact and centroids do not depend on partitioning.
        return weighted.with_values(np.rint(weighted.values * 2**12) / 2**12)

    @cached_property
    def _targets(self) -> NearestNeighbourIndex:
        return NearestNeighbourIndex(self.directions)

    def match(self, vectors: Entries) -> tuple[np.ndarray, np.ndarray]:
        """Return the same result as `nearest`, using the much faster nearest-neighbour index."""
        indices, max_cosines = self._targets.nearest(vectors)
        return np.where(max_cosines >= self.min_cosine, indices, -1), max_cosines

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid index (-1 for an outlier) and highest cosine similarity."""
        indices, max_cosines = argmax_with_score(
            normalize_rows(vectors) @ self.directions.T
        )
        return np.where(max_cosines >= self.min_cosine, indices, -1), max_cosines

    def select(self, indices: np.ndarray) -> "TopicModel":
        """Return a model with only the topics selected by an index array or boolean mask."""
        return replace(
            self,
            topics=self.topics[indices],
            sizes=self.sizes[indices],
            centres=self.centres[indices],
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the `topic` of each row's `embedding`, with the cosine similarity as `confidence`. Supports streaming.

        If the model has no centroids, confidence is 0 and the topic is `OUTLIER` when `min_cosine` > 0, else null.
        """
        if not len(self.topics):
            topic = lit(OUTLIER if self.min_cosine > 0 else None).cast("bigint")
            return df.withColumns({"topic": topic, "confidence": lit(0.0)})
        topic_ids = np.append(self.topics, OUTLIER)

        @batch_udf("topic bigint, confidence double")
        def nearest_topic(embeddings: pa.Array) -> pa.Array:
            matches = [
                self.match(self.entries(embeddings[chunk]))
                for chunk in vector_chunk_slices(embeddings)
            ]
            indices, cosines = map(np.concatenate, zip(*matches))
            return pa.StructArray.from_arrays(
                [topic_ids[indices], cosines], ["topic", "confidence"]
            )

        matched_df = df.withColumn("_match", nearest_topic("embedding"))
        return matched_df.withColumns(
            {name: col("_match")[name] for name in ("topic", "confidence")}
        ).drop("_match")

    def assign_text(
        self, df: DataFrame, text_col: Column | str, encoder: Encoder
    ) -> DataFrame:
        """Embed `text_col` and assign topics. `encoder` must be the one that produced the training embeddings."""
        return self.assign(embed(df, text_col, encoder)).drop("embedding")

    def assign_left_out(self, tickets_df: DataFrame) -> DataFrame:
        """Add the leave-one-out `predicted` topic and `confidence` for the tickets passed to `fit_centroids`.

        Only the centroid of a ticket's own `topic` changes, and it is derived from the mean and size without refitting.
        """
        if not len(self.topics):
            return tickets_df.withColumns(
                {"predicted": lit(None).cast("bigint"), "confidence": lit(0.0)}
            )

        def find_nearest_leave_one_out(
            labels: np.ndarray, vectors: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            cosines = normalize_rows(vectors) @ self.directions.T
            rows, topic_indices = np.nonzero(labels[:, None] == self.topics)
            remaining_sums = (
                self.centres[topic_indices] * self.sizes[topic_indices, None]
                - vectors[rows]
            )
            # If the topic's other vectors are all zero, clear the rounding residue so it is not scaled to a unit vector.
            remaining_sums[
                np.linalg.norm(remaining_sums, axis=1)
                <= 1e-9 * np.linalg.norm(vectors[rows], axis=1)
            ] = 0
            held_out_cosines = np.einsum(
                "ij,ij->i",
                normalize_rows(vectors[rows]),
                normalize_rows(remaining_sums),
            )
            cosines[rows, topic_indices] = np.where(
                self.sizes[topic_indices] > 1, held_out_cosines, -np.inf
            )
            return argmax_with_score(cosines)

        @batch_udf("predicted bigint, confidence double")
        def predict_leave_one_out(topics: pa.Array, embeddings: pa.Array) -> pa.Array:
            matches = [
                find_nearest_leave_one_out(
                    topics[chunk].to_numpy(), self.vectors(embeddings[chunk])
                )
                for chunk in chunk_slices(len(topics))
            ]
            indices, cosines = map(np.concatenate, zip(*matches))
            columns = pa.array(
                self.topics[indices], mask=np.isinf(cosines)
            ), np.nan_to_num(cosines, neginf=0)
            return pa.StructArray.from_arrays(columns, ["predicted", "confidence"])

        return tickets_df.withColumn(
            "_match", predict_leave_one_out("topic", "embedding")
        ).select(*tickets_df.columns, "_match.*")

    def recentred(self, points: PartialSums | PointBlocks) -> "TopicModel":
        """Run one k-means step over `embedding` and `weight`, setting each centroid to the mean of its assigned points.

        Sizes become the summed weights, and empty topics are dropped. `PointBlocks` must hold the output of `entries`.
        """
        if not len(self.topics):
            return self

        def accumulate(
            sums: np.ndarray, vectors: Entries, counts: np.ndarray, weights: np.ndarray
        ) -> None:
            assignments = self.match(vectors)[0]
            members = vectors.take(inliers := np.flatnonzero(assignments >= 0))
            flat_sums = sums.reshape(-1)
            offsets = assignments[inliers] * sums.shape[1]
            counts = counts[inliers]
            np.add.at(flat_sums, offsets, counts)
            np.add.at(flat_sums, offsets + 1, weights[inliers])
            np.add.at(
                flat_sums,
                offsets[members.rows] + 2 + members.columns,
                members.values * counts[members.rows],
            )

        def accumulate_batch(sums: np.ndarray, batch: pa.RecordBatch) -> None:
            accumulate(
                sums,
                self.entries(batch["embedding"]),
                np.ones(len(batch)),
                batch["weight"].to_numpy().astype(float),
            )

        shape = len(self.topics), self.centres.shape[1] + 2
        return self.with_sums(
            points.run(
                shape,
                accumulate if isinstance(points, PointBlocks) else accumulate_batch,
            )
        )

    def with_sums(self, sums: np.ndarray) -> "TopicModel":
        """Return a model with centroids and sizes computed from `accumulate_members` sums, dropping empty topics."""
        means = sums[:, 2:] / np.maximum(sums[:, :1], 1)
        return replace(self, sizes=sums[:, 1].astype(np.int64), centres=means).select(
            sums[:, 0] > 0
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with `topic`, `tickets` and `centre` columns."""
        table = pa.table(
            {
                "topic": self.topics,
                "tickets": self.sizes,
                "centre": from_matrix(self.centres),
            }
        )
        return spark.createDataFrame(table)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as Parquet."""
        record = {
            "topics": from_matrix(self.topics[None]),
            "sizes": from_matrix(self.sizes[None]),
            "centres": pa.ListArray.from_arrays(
                [0, len(self.topics)], from_matrix(self.centres)
            ),
            "min_cosine": pa.array([self.min_cosine], pa.float64()),
            "emphasis": pa.array([self.emphasis], pa.list_(pa.float64())),
        }
        spark.createDataFrame(pa.table(record)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TopicModel":
        """Load a model written by `save`. The round trip is lossless."""
        record = spark.read.parquet(path).toArrow()
        topics, sizes, centroids, dimension_weights = (
            record[name][0].values
            for name in ("topics", "sizes", "centres", "emphasis")
        )
        return cls(
            topics.to_numpy(),
            sizes.to_numpy(),
            to_matrix(centroids),
            record["min_cosine"][0].as_py(),
            None if dimension_weights is None else dimension_weights.to_numpy(),
        )


def accumulate_members(
    sums: np.ndarray,
    membership_mask: np.ndarray,
    vectors: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Add the count, weights and vectors of the points selected by `membership_mask` to each row of `sums`, in place."""
    membership_mask = membership_mask.astype(float)
    sums[:, 0] += membership_mask.sum(axis=1)
    sums[:, 1] += membership_mask @ weights
    sums[:, 2:] += membership_mask @ vectors


def compute_centroid_components(tickets_df: DataFrame) -> DataFrame:
    """Return the `mean` value and ticket count for each non-negative `topic` and `embedding` dimension (`place`)."""
    exploded_df = tickets_df.filter(col("topic") >= 0).select(
        "topic", posexplode("embedding").alias("place", "x")
    )
    return exploded_df.groupBy("topic", "place").agg(
        avg("x").alias("mean"), count("*").alias("tickets")
    )


def model_from_components(components: pa.Table) -> TopicModel:
    """Build a model from the collected output of `compute_centroid_components`."""
    topics, first_indices, topic_indices = np.unique(
        components["topic"].to_numpy(), return_index=True, return_inverse=True
    )
    dimensions = components["place"].to_numpy()
    centroids = np.zeros((len(topics), dimensions.max(initial=-1) + 1))
    centroids[topic_indices, dimensions] = components["mean"].to_numpy()
    return TopicModel(
        topics.astype(np.int64),
        components["tickets"].to_numpy()[first_indices],
        centroids,
    )


def fit_centroids(tickets_df: DataFrame) -> TopicModel:
    """Fit a model whose centroid for each non-negative `topic` is the mean `embedding` of its tickets."""
    components = collect_bounded(
        compute_centroid_components(tickets_df), MAX_MODEL_ELEMENTS
    )
    if components is None:
        raise ValueError(
            f"There are too many topics: a model may hold {MAX_MODEL_ELEMENTS} numbers at most."
        )
    return model_from_components(components)


def refine_topics(
    tickets_df: DataFrame, min_cosine: float = 0.25, max_iterations: int = 10
) -> DataFrame:
    """Reassign tickets to their nearest centroid and refit until convergence or `max_iterations`, preserving topic ids.

    Returns the tickets with a non-zero embedding, with `old_topic`, the new `topic` and its `confidence`.
    Centroids determine the labels, so iterations update only the centroids and the tickets are labelled once at the end.
    """
    nonzero_df = materialize(tickets_df.filter(exists("embedding", lambda x: x != 0)))
    points = PartialSums(nonzero_df.select("embedding", lit(1).alias("weight")))
    model = replace(fit_centroids(nonzero_df), min_cosine=min_cosine)
    for _ in range(max_iterations - 1):
        previous_model = model
        model = model.recentred(points)
        if np.array_equal(previous_model.sizes, model.sizes) and np.array_equal(
            previous_model.centres, model.centres
        ):
            break
    return model.assign(nonzero_df.withColumnRenamed("topic", "old_topic"))
