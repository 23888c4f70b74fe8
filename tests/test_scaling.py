"""Check that the operators for skewed keys and large tables return the same rows as their naive equivalents."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, spark_partition_id, when

from tests.support import (
    assert_same_rows,
    frame,
    physical_plan,
    records,
    session_settings,
)
from ticketloom.functions.text import words
from ticketloom.operators import priority
from ticketloom.operators.candidates import with_ranked_candidates
from ticketloom.plans.subtopics import read_subtopics
from ticketloom.scaling import lookups, ranking, running
from ticketloom.scaling.partial_sums import PartialSums
from ticketloom.scaling.sizing import collect_bounded
from ticketloom.sources.starter_rules import build_starter_rules
from ticketloom.sources.tables import read_stop_words, read_table


def test_salted_join_spreads_hot_and_null_keys_without_dropping_rows(
    spark, nothing_is_small
):
    key = when(col("id") < 1000, "hot").when(
        col("id") >= 2000, col("id").cast("string")
    )
    df = spark.range(3000).withColumn("key", key)
    lookup = frame(
        spark, [("hot", 1), ("2000", 2), ("unused", 3)], "key string, value int"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = lookups.salted_join(df, lookup, ["key"], rows_per_salt=20)
        rows = records(joined.withColumn("task", spark_partition_id()), "id")

    assert [row["value"] for row in rows] == [1] * 1000 + [None] * 1000 + [2] + [
        None
    ] * 999
    for group in (rows[:1000], rows[1000:2000]):
        assert np.bincount([row["task"] for row in group]).max() < 300


def test_small_lookup_join_avoids_shuffle(spark):
    joined = lookups.join_lookup(
        spark.range(10**12), frame(spark, [(1, "a")], "id bigint, value string"), ["id"]
    )
    assert "hashpartitioning" not in physical_plan(joined)


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_lookup_array_items_preserves_order_and_nulls_and_matches_within_group(
    spark, threshold
):
    rows = [
        (1, "g", ["b", "x", "a", "b", None]),
        (2, "h", ["a", "b"]),
        (3, "g", []),
        (4, "g", None),
        (5, None, ["a"]),
    ]
    rows.append((6, "g", ["a", "absent"] * 20))
    entries = [
        ("g", "a", 1),
        ("g", "b", 2),
        ("h", "a", 3),
        ("g", None, 4),
        (None, "a", 5),
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        documents = frame(
            spark, rows, "ticket_id int, category string, tokens array<string>"
        )
        table = frame(spark, entries, "category string, key string, value int")
        found = records(
            lookups.lookup_array_items(
                documents, "tokens", table, "found", group="category"
            ),
            "ticket_id",
        )
    assert [row["found"] for row in found] == [
        [2, None, 1, 2, None],
        [3, None],
        [],
        None,
        [None],
        [1, None] * 20,
    ]


def test_large_stop_word_list_matches_inlined_result(spark, awkward_dir, monkeypatch):
    tickets = read_table(spark, awkward_dir, "tickets")
    stop_words = read_stop_words(spark, awkward_dir)
    inlined = records(
        lookups.remove_stop_words(tickets, words("description"), stop_words, "kept")
    )
    monkeypatch.setattr(lookups, "MAX_INLINED_WORDS", 5)
    assert_same_rows(
        records(
            lookups.remove_stop_words(tickets, words("description"), stop_words, "kept")
        ),
        inlined,
    )


def test_large_rule_list_matches_inlined_scores(spark, awkward_dir, monkeypatch):
    tickets = read_table(spark, awkward_dir, "topic_tickets")
    rules = read_table(spark, awkward_dir, "priority_rules")
    columns = "ticket_id", "keyword_score", "topic_score", "priority"
    inlined = records(priority.score(tickets, rules).select(*columns))
    monkeypatch.setattr(priority, "MAX_INLINED_WORDS", 5)
    assert_same_rows(records(priority.score(tickets, rules).select(*columns)), inlined)


def test_starter_rules_score_whole_words_and_differ_by_profile(spark):
    rows = [
        (1, "URGENT: add rice, add oats now", 99),
        (2, "address changed", 1),
        (3, "help", None),
        (4, None, 3),
    ]
    tickets = frame(spark, rows, "ticket_id int, description string, topic bigint")

    def get_scores(profile, topic_points):
        rules = priority.with_topic_points(
            build_starter_rules(spark), topic_points, profile
        )
        scored = records(priority.score(tickets, rules, profile), "ticket_id")
        return [(row["hybrid_score"], row["priority"]) for row in scored]

    assert get_scores(priority.BATCH_PROFILE, {1: 3}) == [
        (8, "High"),
        (3, "High"),
        (1, "Medium"),
        (0, "Low"),
    ]
    assert get_scores(priority.SERVING_PROFILE, {1: 2}) == [
        (8, "High"),
        (2, "Medium"),
        (1, "Low"),
        (0, "Low"),
    ]


def test_large_catalog_ranking_matches_broadcast_ranking(spark, awkward_dir):
    tickets = read_table(spark, awkward_dir, "topic_tickets")
    subtopics = read_subtopics(spark, awkward_dir)

    def rank_candidates(**kwargs):
        ranked_df = with_ranked_candidates(tickets, subtopics, **kwargs)
        return records(
            ranked_df.select(
                "ticket_id", "ranked.phrase", "ranked.position", "ranked.similarity"
            )
        )

    assert_same_rows(rank_candidates(max_shipped=5), rank_candidates())


def test_group_index_is_contiguous_across_range_partitions(spark, nothing_is_small):
    terms = [("hot", f"t{n:03}") for n in range(300)] + [("cold", "b"), ("cold", "a")]
    df = frame(
        spark,
        random.Random(1).sample(terms, len(terms)),
        "category string, term string",
    )
    indexed = records(
        ranking.add_group_index(df, ["category"], ["term"], "number"),
        "category",
        "term",
    )
    assert [row["number"] for row in indexed] == [0, 1, *range(300)]


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark):
    ranked = ranking.top_k_per_group(
        spark.range(100).withColumn("key", col("id") > 5), ["key"], ["id"], 3
    )
    assert "row_number(), 3, Partial" in physical_plan(ranked)


@pytest.mark.parametrize("inclusive", [True, False])
def test_cumulative_aggregates_carry_across_blocks(spark, inclusive):
    rng = random.Random(2)
    turns = sorted(rng.sample(range(-30, 200), 80))
    values = [rng.choice([None, None, None, rng.randint(1, 99)]) for _ in turns]
    rows = [(1, turn, *[value] * 4) for turn, value in zip(turns, values)] + [
        (2, 0, 500, 500, 500, 500)
    ]
    df = frame(
        spark,
        rng.sample(rows, len(rows)),
        "key int, turn int, a int, b int, c int, d bigint",
    )
    aggs = {
        "a": running.earliest,
        "b": running.latest,
        "c": running.highest,
        "d": running.summed,
    }
    result = records(
        running.cumulative_aggregate_in_blocks(
            df, "key", "turn", aggs, 7, inclusive
        ).filter("key = 1"),
        "turn",
    )

    prefixes = list(
        accumulate(([value] if value else [] for value in values), initial=[])
    )
    expected = [
        (prefix[0], prefix[-1], max(prefix), sum(prefix)) if prefix else (None,) * 4
        for prefix in prefixes
    ]
    assert [tuple(row[name] for name in aggs) for row in result] == (
        expected[1:] if inclusive else expected[:-1]
    )


@pytest.mark.parametrize("length", [0, 3, 40])
def test_window_size_is_bounded_by_block_size_plus_carry_row(spark, length):
    def max_window_size(value, order, over):
        return greatest(over(count("*")), over(F.max(value)))

    rows = [(1, turn, 0, str(turn)) for turn in range(length)]
    df = frame(spark, rows, "key int, turn int, width bigint, lines string")
    aggs = {"width": max_window_size, "lines": running.as_lines}
    result = records(
        running.cumulative_aggregate_in_blocks(df, "key", "turn", aggs, 4), "turn"
    )
    assert [row["lines"] for row in result] == [
        "\n".join(map(str, range(turn + 1))) for turn in range(length)
    ]
    assert all(row["width"] <= 5 for row in result)


@pytest.mark.parametrize("max_fetched_bytes", [0, 10**9])
def test_partial_sums_are_correct_with_and_without_shuffle(spark, max_fetched_bytes):
    def add_batch(sums, batch):
        np.add.at(sums.reshape(-1), batch["id"].to_numpy() // 3, 1)

    sums = PartialSums(spark.range(27_000, numPartitions=5), max_fetched_bytes).run(
        (10, 1000), add_batch
    )
    assert (sums[:9] == 3).all() and not sums[9].any()


def test_collect_bounded_returns_none_above_row_limit(spark):
    assert collect_bounded(spark.range(5), 5).num_rows == 5
    assert collect_bounded(spark.range(10**12), 5) is None


def test_sparse_partial_sums_collect_fewer_bytes_than_dense_array(spark, monkeypatch):
    def add_batch(sums, batch):
        np.add.at(sums, batch["id"].to_numpy() * 7_919 % len(sums), 1)

    def spy_to_arrow(self):
        collected.append(to_arrow(self))
        return collected[-1]

    df = spark.range(6_000, numPartitions=6)
    collected = []
    to_arrow = type(df).toArrow
    monkeypatch.setattr(type(df), "toArrow", spy_to_arrow)
    sums = PartialSums(df).run((200_000,), add_batch)
    assert (
        sums.sum() == 6_000
        and sum(table.nbytes for table in collected) < sums.nbytes / 4
    )
