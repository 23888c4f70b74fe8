"""Check that passes over materialized blocks yield the same centroids as row-wise passes, with less computation."""

import numpy as np
import pyarrow as pa

from ticketloom.functions.vectors import (
    Entries,
    NearestNeighbourIndex,
    argmax_with_score,
    pack_vectors,
    normalize_rows,
)
from ticketloom.operators.point_blocks import materialize_blocks
from ticketloom.operators.topic_model import TopicModel
from ticketloom.scaling.partial_sums import PartialSums


def sparse_matrix(num_rows: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.standard_normal((num_rows, 256), np.float32) * (
        rng.random((num_rows, 256)) < 0.02
    )


def test_blocks_deduplicate_points_and_preserve_centroids(spark):
    matrix = sparse_matrix(50, 1)[np.random.default_rng(2).integers(50, size=3_000)]
    points = spark.createDataFrame(
        pa.table({"embedding": pack_vectors(matrix), "weight": np.arange(3_000) % 7})
    )
    model = TopicModel(
        np.arange(9),
        np.zeros(9),
        sparse_matrix(9, 3).astype(float),
        0.05,
        np.linspace(1, 3, 256),
    )
    blocks = materialize_blocks(points, model.entries, 256)

    def count_points(sums, vectors, counts, weights):
        sums += vectors.shape[0], counts.sum()

    assert blocks.run((2,), count_points).tolist() == [
        len(set(pack_vectors(matrix).to_pylist())),
        3_000,
    ]
    by_blocks = model.recentred(blocks)
    by_rows = model.recentred(PartialSums(points))
    assert len(by_rows.topics) > 1
    assert np.array_equal(by_blocks.centres, by_rows.centres) and np.array_equal(
        by_blocks.sizes, by_rows.sizes
    )


def test_nearest_neighbour_search_avoids_densifying_sparse_vectors(monkeypatch):
    matrix = sparse_matrix(4_000, 4)
    targets = normalize_rows(np.random.default_rng(5).standard_normal((300, 256)))
    matrix[0], targets[7] = 0, targets[3]
    dense_counts, to_matrix = [], Entries.to_matrix
    monkeypatch.setattr(
        Entries,
        "to_matrix",
        lambda *args: dense_counts.append(args[0].shape[0]) or to_matrix(*args),
    )
    indices, cosines = NearestNeighbourIndex(targets).nearest(
        Entries.of(pack_vectors(matrix))
    )

    expected_indices, expected_cosines = argmax_with_score(
        normalize_rows(matrix.astype(float)) @ targets.T
    )
    assert np.array_equal(indices, expected_indices) and np.allclose(
        cosines, expected_cosines, rtol=0, atol=1e-12
    )
    assert sum(dense_counts) < 200
