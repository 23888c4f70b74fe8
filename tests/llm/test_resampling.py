"""Tests for importance resampling against a pure-Python reference."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text
from tests.support import assert_same_rows, data_dir, frame, records, read_table_records
from ticketloom.llm import queries
from ticketloom.llm.resampling import (
    top_n_condition,
    select_sampled_documents,
    fit_importance,
    resample,
)

COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def buckets_of(text: str | None) -> list[int]:
    words = tokenize(text)
    return [
        zlib.crc32(b" ".join(words[i : i + n])) % 10_000
        for n in (1, 2, 3)
        for i in range(len(words) - n + 1)
    ]


def brute_force_resample(
    rows: list[tuple], targets: list[str | None], percent: int
) -> list[dict]:
    features = [buckets_of(text) for _, text in rows]
    source_counts, target_counts = (
        Counter(bucket for buckets in corpus for bucket in buckets)
        for corpus in (features, map(buckets_of, targets))
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = [
        math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in range(10_000)
    ]

    expected, candidates = [], []
    for (doc_id, text), buckets in zip(rows, features):
        weight = sum(log_ratios[bucket] for bucket in buckets)
        id_hash = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = (
            None
            if doc_id is None
            else weight
            + math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        )
        expected.append(dict(zip(COLUMNS, (doc_id, len(buckets), weight, score, None))))
        candidates += expected[-1:] * (doc_id is not None and len(tokenize(text)) >= 20)
    candidates.sort(key=lambda row: (-row["score"], row["doc_id"]))
    for rank, row in enumerate(candidates[: percent * len(candidates) // 100], 1):
        row["rank"] = rank
    return expected


def draw(spark, rows, targets, percent):
    docs = documents(spark, rows, "score", "row", "rank", "weight")
    return docs, resample(
        docs, fit_importance(docs, documents(spark, list(enumerate(targets)))), percent
    )


@pytest.mark.parametrize("percent", [0, 50, 100])
def test_resampling_matches_brute_force_on_edge_cases(spark, percent):
    rng = random.Random(0)
    texts = [
        random_text(rng, rng.randint(15, 40), "aAÉé0_.") for _ in range(60)
    ] + EDGE_CASE_TEXTS
    texts += [
        random_text(rng, 70_000),
        " ".join("x" * length for length in range(25, 45)),
        "漢" * 5000,
    ]
    rows = [(i * 2**33 - 9, text) for i, text in enumerate(texts)]
    rows += [(5, random_text(rng, 25, "aé0"))] * 150 + [(None, texts[-2])]
    targets = [*texts[:5], None, ""]
    actual = records(draw(spark, rows, targets, percent)[1].select(COLUMNS))
    assert_same_rows(actual, brute_force_resample(rows, targets, percent))


def test_sample_follows_target_distribution_and_includes_text(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, random_text(rng, 30, "ab" if doc_id % 10 else "xy"))
        for doc_id in range(200)
    ]
    docs, ranks = draw(spark, rows, [random_text(rng, 3000, "xy")], 5)
    sampled = records(select_sampled_documents(docs, ranks), "rank")
    assert [row["rank"] for row in sampled] == list(range(1, 11))
    assert all(
        row["doc_id"] % 10 == 0 and row["text"] == rows[row["doc_id"]][1]
        for row in sampled
    )


@pytest.mark.parametrize("wanted", [1, 7, 8, 20])
def test_top_n_condition_breaks_ties_and_covers_full_bigint_range(spark, wanted):
    keys = [
        (a, b) for a in (-(2**63), 0, 1, 2**63 - 1) for b in (-(2**40), -1, 0, 3, 2**62)
    ]
    df = frame(spark, keys, "a bigint, b bigint")
    top_n_df = df.filter(top_n_condition(df, [col("a"), col("b")], wanted))
    assert sorted(map(tuple, top_n_df.collect())) == keys[:wanted]


def test_empty_tables(spark):
    assert records(draw(spark, [], ["a b"], 5)[1]) == []
    rows = [(1, "a b " * 10)]
    assert records(
        draw(spark, rows, [], 100)[1].select(COLUMNS)
    ) == brute_force_resample(rows, [], 100)


def test_query_matches_brute_force_on_corpus(spark, nothing_is_small):
    input_dir = data_dir("sf0.001")
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_records(input_dir, "documents")
    ]
    expected = brute_force_resample(
        rows, [row["text"] for row in read_table_records(input_dir, "benchmark")], 5
    )
    assert_same_rows(
        records(queries.importance_resampling(spark, input_dir).select(COLUMNS)),
        expected,
    )
