"""Tests for exact top-k search against a brute-force reference."""

import random
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import assert_query_matches_sql
from tests.support import assert_same_rows, frame, records
from ticketloom.llm import queries, queries_sql
from ticketloom.llm import top_k as search
from ticketloom.llm.top_k import METRICS, top_k

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(vectors: dict, metric: str, k: int) -> list[dict]:
    def compute_score(left, right):
        pairs = zip_longest(left, right, fillvalue=0)
        total = sum(
            -((a - b) ** 2) if metric == "euclidean" else a * b for a, b in pairs
        )
        return min(max(total, -(2**63)), 2**63 - 1)

    expected = []
    for query_id in (vec_id for vec_id in vectors if vec_id % 7 == 0):
        ranked = sorted(
            (-compute_score(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in vectors.keys() - {query_id}
        )
        for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1):
            expected.append(
                {
                    "query_id": query_id,
                    "rank": rank,
                    "vec_id": vec_id,
                    "score": -neg_score,
                }
            )
    return expected


@pytest.mark.parametrize("metric", METRICS)
def test_top_k_matches_brute_force(spark, metric):
    rng = random.Random(0)
    vectors = {
        vec_id: [rng.randint(-9, 9) + vec_id % 5 * 10 for _ in range(40)]
        for vec_id in range(-7, 500)
    }
    vectors |= dict.fromkeys(range(500, 540), vectors[3]) | {
        546: [],
        553: [0] * 40,
        560: [5, -5],
        567: [1] * 70,
    }
    vectors |= {574: [2**40] * 3, 575: [2**30], 576: [-(2**30)]}
    invalid_rows = [
        (581, None),
        (588, [1, None]),
        (None, vectors[3]),
        (14, vectors[14]),
        (21, [999]),
    ]
    df = frame(spark, [*vectors.items(), *invalid_rows], SCHEMA).withColumns(
        {"score": lit(1), "row_block": lit(1)}
    )
    result = top_k(df.filter("vec_id % 7 = 0"), df, 5, metric, block_numbers=5_000)
    assert_same_rows(records(result), brute_force_top_k(vectors, metric, 5))


@pytest.mark.parametrize("metric", METRICS)
def test_most_smooth_vector_pairs_are_pruned_before_full_resolution(
    spark, monkeypatch, metric
):
    random_walks = (
        np.random.default_rng(0).integers(-20, 21, (1_000, 64)).cumsum(axis=1)
    )
    vectors = dict(enumerate(random_walks.tolist()))
    original_products = search._products
    refined_pair_count = spark.sparkContext.accumulator(0)

    def products_spy(query_vectors, query_idx, candidate_vectors, candidate_idx):
        refined_pair_count.add(len(query_idx) * (query_vectors.shape[1] == 64))
        return original_products(
            query_vectors, query_idx, candidate_vectors, candidate_idx
        )

    monkeypatch.setattr(search, "_products", products_spy)
    df = frame(spark, list(vectors.items()), SCHEMA)
    result = top_k(df.filter("vec_id % 7 = 0"), df, 5, metric, block_numbers=16_000)
    assert_same_rows(records(result), brute_force_top_k(vectors, metric, 5))
    assert 0 < refined_pair_count.value < 143 * 999 / 10


@pytest.mark.parametrize("vectors", [{}, {0: [1]}, {1: [1]}, {0: [1], 1: [2], 2: [2]}])
def test_tables_with_fewer_than_k_rows(spark, vectors):
    df = frame(spark, list(vectors.items()), SCHEMA)
    assert_same_rows(
        records(top_k(df.filter("vec_id % 7 = 0"), df)),
        brute_force_top_k(vectors, "inner_product", 5),
    )


def test_query_excludes_null_and_non_finite_vectors(spark, tmp_path):
    vectors = [
        [0.5, -0.001],
        [1.0, 1.0],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [None, 1.0],
        None,
    ]
    table = pa.table(
        {"vec_id": range(6), "embedding": pa.array(vectors, pa.list_(pa.float32()))}
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    actual = records(queries.exact_top_k(spark, str(tmp_path)))
    assert actual == [{"query_id": 0, "rank": 1, "vec_id": 1, "score": 127 * 256}]


def test_query_matches_sql(spark):
    assert_query_matches_sql(
        spark, queries.exact_top_k, queries_sql.LARGEST_INNER_PRODUCTS
    )
