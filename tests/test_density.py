"""Tests that neighbour counts from the cosine index match brute force while using far fewer comparisons."""

import numpy as np
import pyarrow as pa
import pytest

from tests.support import physical_plan
from ticketloom.functions.vectors import (
    from_matrix,
    pack_vectors,
    to_matrix,
    normalize_rows,
)
from ticketloom.operators import cosine_index
from ticketloom.operators.cosine_index import CosineIndex
from ticketloom.scaling.storage import materialize


def make_clustered_vectors(
    seed: int, sizes: list[int], spread: float, dim: int = 64
) -> np.ndarray:
    """Generate unit vectors in clusters of the given sizes around random centroids."""
    rng = np.random.default_rng(seed)
    centroids = np.repeat(rng.normal(size=(len(sizes), dim)), sizes, axis=0)
    return normalize_rows(centroids + spread * rng.normal(size=centroids.shape))


def make_pool_df(spark, vectors, threshold=0.5, weight=1):
    columns = {
        "weight": np.full(len(vectors), weight),
        "near": np.full(len(vectors), threshold),
    }
    table = pa.table(
        {"key": np.arange(len(vectors)), "embedding": from_matrix(vectors), **columns}
    )
    return materialize(spark.createDataFrame(table))


def rows_around(index: CosineIndex, size: int, **options) -> np.ndarray:
    result = index.rows_around(index.points, **options).toArrow()
    counts = np.zeros(size, int)
    counts[result["key"]] = result["rows"]
    return counts


@pytest.fixture
def comparisons(spark, monkeypatch):
    """Return a helper that runs a function and counts the index's comparisons with pivots, centroids and points."""
    counter = spark.sparkContext.accumulator(0)

    def counting_cosines(left, right):
        counter.add(len(left) * len(right))
        return left @ right.T

    def count_comparisons(func):
        before = counter.value
        func()
        return counter.value - before

    monkeypatch.setattr(cosine_index, "_cosines", counting_cosines)
    return count_comparisons


@pytest.mark.parametrize("width", [3, 64])
def test_neighbour_counts_match_brute_force(spark, width):
    rng = np.random.default_rng(width)
    parts = [
        make_clustered_vectors(1, [6] * 50, 0.1, width),
        make_clustered_vectors(2, [40] * 5, 0.9, width),
        make_clustered_vectors(3, [1] * 200, 0, width),
    ]
    vectors = np.vstack(
        [
            *parts,
            make_clustered_vectors(4, [400], 0, width),
            np.zeros((3, width)),
            -parts[0][:9],
        ]
    )
    thresholds = rng.uniform(0.2, 0.99, len(vectors))
    weights = rng.integers(1, 2**33, len(vectors))
    index = CosineIndex.build(
        make_pool_df(spark, vectors, thresholds, weights), tile_points=100
    )
    assert (
        rows_around(index, len(vectors)).tolist()
        == ((vectors @ vectors.T >= thresholds) @ weights).tolist()
    )
    assert index.points.groupBy("block", "tile").count().filter("count > 150").isEmpty()


def test_counts_are_exact_for_loose_clusters_with_a_common_direction(spark):
    residuals = np.vstack(
        [
            make_clustered_vectors(1, [16] * 30, 4 / 3, 256),
            make_clustered_vectors(2, [1] * 1_500, 0, 256),
        ]
    )
    vectors = normalize_rows(3 * make_clustered_vectors(3, [1], 0, 256) + residuals)
    expected = (vectors @ vectors.T >= 0.925).sum(axis=1)
    index = CosineIndex.build(make_pool_df(spark, vectors, 0.925), tile_points=256)
    assert (expected > 12).sum() > 400 and rows_around(
        index, len(vectors)
    ).tolist() == expected.tolist()


def test_queries_search_only_their_own_cluster(spark, comparisons):
    vectors = make_clustered_vectors(0, [300] * 40, 0.1, 128)
    counts = []
    index = CosineIndex.build(make_pool_df(spark, vectors), tile_points=300)
    num_comparisons = comparisons(
        lambda: counts.extend(rows_around(index, len(vectors)))
    )
    assert set(counts) == {300} and num_comparisons < 100 * len(vectors)


def test_probe_limit_bounds_comparisons_among_unrelated_points_with_high_recall(
    spark, comparisons
):
    vectors = np.vstack(
        [
            make_clustered_vectors(1, [16] * 20, 0.3),
            make_clustered_vectors(2, [1] * 8_000, 0),
        ]
    )
    counts = []
    index = CosineIndex.build(make_pool_df(spark, vectors, 0.7), tile_points=128)
    num_comparisons = comparisons(
        lambda: counts.extend(rows_around(index, len(vectors), probes=8))
    )
    assert (
        max(counts) == 16
        and np.mean(counts[:320]) >= 0.9 * 16
        and num_comparisons < len(vectors) ** 2 / 6
    )


def test_sparse_vectors_are_stored_without_zeros_and_counted_exactly_without_all_pairs(
    spark, comparisons
):
    rng, counts = np.random.default_rng(3), []
    centroids = rng.normal(size=(300, 512)) * (rng.random((300, 512)) < 0.02)
    dense = (
        np.repeat(centroids, 10, axis=0) * (rng.random((3_000, 512)) < 0.7)
    ).astype(np.float32)
    thresholds = rng.uniform(0.2, 0.9, 3_000)
    weights = rng.integers(1, 2**33, 3_000)
    packed = pack_vectors(dense)
    assert packed.nbytes < dense.nbytes / 10 and (to_matrix(packed) == dense).all()

    points = pa.table(
        {
            "key": np.arange(3_000),
            "embedding": packed,
            "weight": weights,
            "near": thresholds,
        }
    )
    index = CosineIndex.build(materialize(spark.createDataFrame(points)))
    vectors = normalize_rows(dense.astype(float))
    num_comparisons = comparisons(lambda: counts.extend(rows_around(index, 3_000)))
    assert (
        counts == ((vectors @ vectors.T >= thresholds) @ weights).tolist()
        and num_comparisons < 3_000**2 / 10
    )


def test_exact_counts_do_not_explode_or_broadcast_queries(spark):
    index = CosineIndex.build(
        make_pool_df(spark, make_clustered_vectors(1, [1] * 500, 0)), tile_points=50
    )
    plan = physical_plan(index.rows_around(index.points))
    assert "Generate" not in plan and "Broadcast" not in plan
