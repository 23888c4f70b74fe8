"""Tests for embedding and topic discovery, refinement and extension, against NumPy references and known clusters."""

import json
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.support import (
    axis_vector,
    frame,
    records,
    run_sql,
    read_table_records,
    write_tables,
)
from ticketloom.functions.vectors import (
    Entries,
    from_matrix,
    pack_vectors,
    normalize_rows,
)
from ticketloom.models.baselines import hashing_encoder, topic_encoder
from ticketloom.operators.topic_model import TopicModel
from ticketloom.operators.topic_terms import with_ngrams
from ticketloom.plans import chat, streams_sql
from ticketloom.scaling.storage import materialize


def to_embedding_matrix(rows: list[dict]) -> np.ndarray:
    return np.array([row["embedding"] or [0] * 64 for row in rows])


def assert_numbered_by_size(labels: list[int], first: int = 0) -> None:
    sizes = Counter(label for label in labels if label != -1)
    ordered_sizes = [sizes[first + offset] for offset in range(len(sizes))]
    assert (
        ordered_sizes == sorted(sizes.values(), reverse=True)
        and ordered_sizes[-1] >= 10
    )


def assert_good_topics(rows: list[dict], text_col: str) -> None:
    """Assert that at least 10 topics cover most rows and that texts are closer to their topic than to the corpus."""
    assert_numbered_by_size([row["topic"] for row in rows])
    members = [row for row in rows if row["topic"] != -1]
    assert len({row["topic"] for row in members}) >= 10 and len(members) > len(rows) / 2
    assert all(
        (0 < row["topic_probability"] <= 1) == (row["topic"] != -1) for row in rows
    )
    assert len({(row[text_col], row["topic"]) for row in rows}) == len(
        {row[text_col] for row in rows}
    )

    counts = {
        row[text_col]: Counter(re.findall(r"[^\W\d_]+", row[text_col].lower()))
        for row in rows
    }
    topic_counts = defaultdict(Counter)
    for row in rows:
        topic_counts[row["topic"]].update(counts[row[text_col]])
        topic_counts["all"].update(counts[row[text_col]])
    norms = {
        key: np.linalg.norm(list(word_counts.values()))
        for key, word_counts in topic_counts.items()
    }

    def cosine(word_counts, key):
        dot_product = sum(
            n * topic_counts[key][word] for word, n in word_counts.items()
        )
        return dot_product / np.linalg.norm(list(word_counts.values())) / norms[key]

    assert (
        np.mean(
            [
                cosine(counts[r[text_col]], r["topic"])
                - cosine(counts[r[text_col]], "all")
                for r in members
            ]
        )
        >= 0.1
    )


def make_weighted_points(spark, texts: list[str], weights: list[int]):
    embeddings = pack_vectors(topic_encoder()(texts))
    points = pa.table(
        {"key": np.arange(len(texts)), "embedding": embeddings, "weight": weights}
    )
    return materialize(spark.createDataFrame(points).repartition(6)), embeddings


def test_refit_on_outliers_finds_cohesive_clusters_covering_dense_regions(
    spark, medium_dir, tmp_path
):
    rows = records(
        chat.refit_on_outliers(spark, medium_dir, str(tmp_path)), "request_id"
    )
    ids = [row["request_id"] for row in rows]
    assert ids == sorted(
        run_sql(streams_sql.OUTLIER_POOL, medium_dir)["request_id"].to_pylist()
    )

    requests = {
        row["request_id"]: row
        for row in read_table_records(medium_dir, "chat_requests")
    }
    vectors = to_embedding_matrix([requests[n] for n in ids])
    labels = np.array([row["new_topic"] for row in rows])
    assert_numbered_by_size(labels.tolist(), first=23)
    for label in set(labels) - {-1}:
        members = vectors[labels == label]
        assert (
            normalize_rows(members)
            @ normalize_rows(members.mean(axis=0, keepdims=True)).T
        ).min() >= 0.4
    is_dense = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.6).sum(
        axis=1
    ) > 15
    assert (labels[is_dense] != -1).mean() >= 0.9 and (
        labels[~vectors.any(axis=1)] == -1
    ).all()

    assert sorted(TopicModel.load(spark, f"{tmp_path}/topic_model").topics) == list(
        range(labels.max() + 1)
    )
    assert {row["topic"] for row in read_table_records(tmp_path, "new_topics")} == set(
        labels
    ) - {-1}
    assert len(read_table_records(tmp_path, "remaining_pool")) == (labels == -1).sum()


@pytest.mark.parametrize("size, expected", [(49, -1), (50, 8)])
def test_refit_requires_minimum_outlier_pool_size(spark, tmp_path, size, expected):
    # Synthetic opening messages, all about the same unseen topic.
    requests = [
        {
            "request_id": n,
            "conv_id": n,
            "message": "Lend us a van?",
            "embedding": axis_vector(1),
        }
        for n in range(size)
    ]
    tickets = [
        {"ticket_id": 1, "topic": 2, "embedding": axis_vector(0)},
        {"ticket_id": 2, "topic": 7},
    ]
    data_dir = write_tables(tmp_path, chat_requests=requests, topic_tickets=tickets)
    assert {
        row["new_topic"] for row in records(chat.refit_on_outliers(spark, data_dir))
    } == {expected}


def test_near_ties_between_centroids_are_resolved_in_double_precision():
    rng = np.random.default_rng(2)
    centroids = np.repeat(
        rng.normal(size=(20, 64)), [1, 3] * 10, axis=0
    ) + 1e-9 * rng.normal(size=(40, 64))
    vectors = rng.normal(size=(500, 64)) * (rng.random((500, 64)) < 0.05)
    model = TopicModel(np.arange(40), np.ones(40, int), centroids, min_cosine=0.2)
    (indices, cosines), expected = model.match(
        Entries.of(from_matrix(vectors))
    ), model.nearest(vectors)
    assert indices.tolist() == expected[0].tolist() and cosines == pytest.approx(
        expected[1], abs=1e-14
    )
