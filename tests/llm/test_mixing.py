"""Tests for per-source token targets and the invariants of the source mixing schedule."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import array, lit, pmod, xxhash64

from tests.llm.corpora import documents, split_words
from tests.support import data_dir, frame, records, read_table_records
from ticketloom.llm import mixing, queries


def make_sizes_df(spark, rows):
    return mixing.document_sizes(
        documents(spark, rows, "size", "key", "slot", schema=", source string")
    )


@pytest.fixture(scope="module")
def sizes(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, "w " * rng.randint(1, 30), rng.choice(["a", "a", "B", None]))
        for doc_id in range(300)
    ]
    edge_cases = [
        (300, None, "a"),
        (301, "", "empty"),
        (302, "w " * 2000, "B"),
        (None, "w w", "a"),
        (303, "w w w", "null"),
    ]
    return make_sizes_df(spark, [*rows, *edge_cases, rows[0]])


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    rows = [(1, "w " * 10, "A"), (2, "w " * 100, "a"), (3, "w " * 50, None)]
    targets = {
        row["source"]: row["target"]
        for row in records(
            queries.build_round_robin_targets(make_sizes_df(spark, rows))
        )
    }
    assert targets == {"A": 20, None: 100, "a": pytest.approx(120)}


def test_unweighted_sources_get_zero_target_and_others_are_capped(spark):
    sizes = make_sizes_df(spark, [(1, "w w", "a"), (2, "w " * 50, "b"), (3, "w", "c")])
    weights = frame(spark, [("a", 1), ("c", None)], "source string, weight int")
    assert [
        row["target"]
        for row in records(mixing.compute_source_targets(sizes, weights), "source")
    ] == [4, 0, 0]


def test_schedule_invariants(spark, sizes):
    targets = queries.build_round_robin_targets(sizes)
    segments = records(
        mixing.build_schedule(sizes, targets, block_tokens=16), "slot", "offset"
    )
    assert segments == records(
        mixing.build_schedule(sizes.repartition(5), targets, block_tokens=16),
        "slot",
        "offset",
    )
    quotas = {
        row["source"]: math.floor(row["target"])
        for row in records(targets)
        if row["target"]
    }

    blocks = defaultdict(list)
    token_counts = Counter()
    for segment in segments:
        assert (
            segment["offset"] == len(blocks[segment["slot"]])
            and segment["start"] + segment["length"] <= segment["size"]
        )
        blocks[segment["slot"]] += [segment["source"]] * segment["length"]
        token_counts.update(
            (segment["doc_id"], segment["epoch"], segment["start"] + i)
            for i in range(segment["length"])
        )
    assert list(blocks) == list(range(len(blocks))) and all(
        len(set(block)) == 1 for block in blocks.values()
    )
    assert sum(len(block) != 16 for block in blocks.values()) <= len(quotas)
    assert Counter(source for block in blocks.values() for source in block) == quotas
    assert set(token_counts.values()) == {1} and {
        epoch for _, epoch, _ in token_counts
    } == {0, 1}

    for source in quotas:
        running_counts = list(
            accumulate(block[0] == source for block in blocks.values())
        )
        assert (
            max(
                abs(count - running_counts[-1] * n_slots / len(blocks))
                for n_slots, count in enumerate(running_counts, 1)
            )
            < 4
        )


def test_slots_match_reference_schedule(spark, sizes):
    # Documents with the same id get the same shuffle hash, so size is the tiebreaker.
    sizes = sizes.union(
        frame(
            spark,
            [(7, "a", 41), (7, "a", 40)],
            "doc_id bigint, source string, size bigint",
        )
    )
    targets = queries.build_round_robin_targets(sizes)
    hashes = [
        pmod(xxhash64("doc_id", lit(epoch).cast("bigint"), lit(0)), lit(2**52))
        for epoch in (0, 1)
    ]
    docs = records(sizes.withColumn("lots", array(*hashes)))
    keyed_targets = targets.withColumn("key", mixing.source_key()).withColumn(
        "turn", xxhash64("key", lit(0))
    )

    block_sources, blocks_by_source = [], {}
    for source in records(
        keyed_targets.withColumn("bin", pmod(xxhash64("key"), lit(256))), "bin", "key"
    ):
        source_docs, tokens = [
            doc for doc in docs if doc["source"] == source["source"]
        ], []
        for epoch in (0, 1):
            shuffled = sorted(
                source_docs, key=lambda doc: (doc["lots"][epoch], doc["size"])
            )
            tokens += [
                (doc["doc_id"], doc["size"])
                for doc in shuffled
                for _ in range(doc["size"])
            ]
        del tokens[math.floor(source["target"]) :]
        blocks = [tokens[start : start + 16] for start in range(0, len(tokens), 16)]
        order = [
            (n * mixing._SHUFFLING_PRIME + source["turn"]) % len(blocks)
            for n in range(len(blocks))
        ]
        blocks_by_source[source["key"]] = [blocks[n] for n in order]
        block_sources += [source["key"]] * len(blocks)
    expected = defaultdict(list)
    stride = mixing.golden_stride(len(block_sources))
    for slot in range(len(block_sources)):
        for doc_key in set(
            blocks_by_source[block_sources[slot * stride % len(block_sources)]].pop(0)
        ):
            expected[doc_key].append(slot)

    usage = records(
        mixing.with_token_usage(
            sizes, mixing.build_schedule(sizes, targets, block_tokens=16)
        )
    )
    assert {
        (row["doc_id"], row["size"]): row["slots"] for row in usage if row["slots"]
    } == expected
    assert 0.35 < stride / len(block_sources) < 0.8


def test_document_repeat_counts_match_token_usage(spark):
    rows = [(i or None, "w " * (i % 17), ["a", "b", None][i % 3]) for i in range(200)]
    docs = documents(
        spark,
        [*rows, (200, None, "a")],
        "key",
        "row",
        "epochs",
        schema=", source string",
    )
    sizes = mixing.document_sizes(docs)
    schedule = mixing.build_schedule(
        sizes, queries.build_round_robin_targets(sizes), block_tokens=16
    )
    usage = [
        row for row in records(mixing.with_token_usage(sizes, schedule)) if row["taken"]
    ]
    repeated = mixing.repeat_documents(docs, schedule)
    expected = Counter(
        {row["doc_id"]: math.floor(row["taken"] / row["size"] + 0.5) for row in usage}
    )
    assert (
        repeated.columns == docs.columns
        and Counter(row["doc_id"] for row in records(repeated)) == expected
    )


@pytest.mark.parametrize("slots", [1, 2, 6, 30_030, 2**40, 10**13])
def test_stride_is_coprime_with_slot_count(slots):
    assert math.gcd(mixing.golden_stride(slots), slots) == 1


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_empty_or_null_input_uses_no_tokens(spark, rows):
    sizes = make_sizes_df(spark, rows)
    usage = mixing.with_token_usage(
        sizes, mixing.build_schedule(sizes, queries.build_round_robin_targets(sizes))
    )
    assert [row["taken"] for row in records(usage)] == [0] * len(rows)


def test_query_meets_source_targets_on_corpus(spark, nothing_is_small):
    docs = read_table_records(data_dir("sf0.001"), "documents")
    mixed = records(queries.source_mix(spark, data_dir("sf0.001")), "doc_id")
    assert [row["size"] for row in mixed] == [
        len(split_words(doc["text"])) for doc in docs
    ]
    assert all(0 <= row["taken"] <= 2 * row["size"] for row in mixed)
    targets = {row["source"]: row["target"] for row in mixed}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row["size"] for row in mixed)
    )
    for source, target in targets.items():
        assert sum(
            row["taken"] for row in mixed if row["source"] == source
        ) == math.floor(target)
