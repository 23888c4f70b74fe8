"""Rank the subtopics of each row's topic by cosine similarity, without exploding or regrouping the rows."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    lit,
    signum,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, StructType

from ticketloom.functions.arrays import let
from ticketloom.functions.batches import batch_udf
from ticketloom.functions.vectors import (
    chunk_slices,
    cosine,
    from_matrix,
    norm,
    unflatten,
    to_matrix,
    normalize_rows,
)
from ticketloom.scaling.lookups import join_lookup
from ticketloom.scaling.sizing import collect_bounded

MAX_BROADCAST_SUBTOPICS = 10_000


def with_ranked_candidates(
    rows: DataFrame,
    subtopics: DataFrame,
    max_shipped: int = MAX_BROADCAST_SUBTOPICS,
    decimals: int | None = None,
) -> DataFrame:
    """Add `ranked`: the subtopics of the row's `topic`, sorted by descending cosine `similarity` to its `embedding`.

    `subtopics` has `topic`, `position` and `embedding`; any other columns are passed through. Similarities are
    rounded to `decimals` if given, and ties are broken by `position`. Up to `max_shipped` subtopics are broadcast
    to the tasks as a matrix; larger tables are joined instead. Embeddings in `rows` may be packed as binary.
    """
    entry_schema = (
        subtopics.select(lit(0.0).alias("similarity"), "*")
        .drop("topic", "embedding")
        .schema
    )
    collected = collect_bounded(subtopics, max_shipped)
    if collected is None:
        return _rank_by_join(rows, subtopics, entry_schema.names[1:], decimals)
    return rows.withColumn("ranked", _rank_in_tasks(collected, entry_schema, decimals))


def _rank_in_tasks(
    subtopics: pa.Table, entry_schema: StructType, decimals: int | None
) -> Column:
    subtopics = subtopics.sort_by([("topic", "ascending"), ("position", "ascending")])
    passthrough_arrays = [
        subtopics[name].combine_chunks() for name in entry_schema.names[1:]
    ]
    parent_topics = subtopics["topic"].to_numpy()
    vectors = subtopics["embedding"].combine_chunks()
    unit_vectors = normalize_rows(to_matrix(vectors))

    def rank_chunk(topics: pa.Array, embeddings: pa.Array) -> pa.Array:
        topic_starts, topic_ends = (
            np.searchsorted(parent_topics, topics.fill_null(0), side)
            for side in ("left", "right")
        )
        lengths = np.where(topics.is_valid(), topic_ends - topic_starts, 0)
        output_starts = np.cumsum(lengths) - lengths
        similarities = np.zeros(lengths.sum())
        if unit_vectors.size:
            queries = normalize_rows(to_matrix(embeddings, unit_vectors.shape[1]))
            for offset in range(lengths.max()):
                mask = lengths > offset
                candidates = unit_vectors[topic_starts[mask] + offset]
                similarities[output_starts[mask] + offset] = np.einsum(
                    "ij,ij->i", queries[mask], candidates
                )
        if decimals is not None:
            similarities = similarities.round(decimals)
        order = np.lexsort((-similarities, np.repeat(output_starts, lengths)))
        subtopic_indices = order + np.repeat(topic_starts - output_starts, lengths)
        columns = [
            similarities[order],
            *(array.take(subtopic_indices) for array in passthrough_arrays),
        ]
        return unflatten(
            pa.StructArray.from_arrays(columns, entry_schema.names), lengths
        )

    @batch_udf(ArrayType(entry_schema.toNullable()))
    def rank_candidates(topics: pa.Array, embeddings: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                rank_chunk(topics[chunk], embeddings[chunk])
                for chunk in chunk_slices(len(topics))
            ]
        )

    return rank_candidates("topic", "embedding")


def _rank_by_join(
    rows: DataFrame,
    subtopics: DataFrame,
    passthrough_cols: list[str],
    decimals: int | None,
) -> DataFrame:
    candidate = struct(
        *passthrough_cols, "embedding", norm("embedding").alias("length")
    )
    candidates_by_topic = subtopics.groupBy("topic").agg(
        collect_list(candidate).alias("ranked")
    )

    def score_candidate(entry: Column, query_norm: Column) -> Column:
        similarity = cosine("_own", entry["embedding"], query_norm * entry["length"])
        similarity = similarity if decimals is None else F.round(similarity, decimals)
        return struct(
            similarity.alias("similarity"),
            *(entry[name].alias(name) for name in passthrough_cols),
        )

    def compare_candidates(a: Column, b: Column) -> Column:
        by_similarity = signum(b["similarity"] - a["similarity"]).cast("int")
        return when(by_similarity != 0, by_similarity).otherwise(
            a["position"] - b["position"]
        )

    scores = let(
        norm("_own"),
        lambda query_norm: transform(
            "ranked", lambda entry: score_candidate(entry, query_norm)
        ),
    )
    ranked = coalesce(array_sort(scores, compare_candidates), F.array())
    joined = join_lookup(rows, candidates_by_topic, ["topic"]).withColumn(
        "_own", _embedding_as_array(rows)
    )
    return joined.select(*rows.columns, ranked.alias("ranked"))


def _embedding_as_array(rows: DataFrame) -> Column:
    @batch_udf("array<float>")
    def unpack(vectors: pa.Array) -> pa.Array:
        list_array = from_matrix(to_matrix(vectors, dtype=np.float32))
        return list_array.take(
            pa.array(
                np.arange(len(list_array)),
                mask=vectors.is_null().to_numpy(zero_copy_only=False),
            )
        )

    return (
        unpack("embedding")
        if rows.schema["embedding"].dataType == BinaryType()
        else col("embedding")
    )
