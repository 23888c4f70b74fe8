"""Test line deduplication and its edit distance check against brute-force implementations."""

import random
from functools import cache

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, levenshtein, zeroifnull

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, split_words
from tests.support import assert_same_rows, data_dir, frame, records, read_table_records
from ticketloom.llm import line_dedup, queries
from ticketloom.llm.edit_distance import (
    bigram_parity_sketch,
    sketches_may_match,
    within_edit_distance,
)
from ticketloom.llm.line_dedup import remove_repeated_lines


def apply_random_edits(rng: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


@cache
def is_within(left: str, right: str, edits: int) -> bool:
    if left == right or edits == 0 or abs(len(left) - len(right)) > edits:
        return left == right
    prefix_len = next(
        (pos for pos, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    return any(
        is_within(left[prefix_len + i :], right[prefix_len + j :], edits - 1)
        for i, j in [(0, 1), (1, 0), (1, 1)]
    )


def brute_force_dedup(rows: list[tuple], edits: int) -> list[dict]:
    seen_lines, removed_by_doc = set(), {}
    for doc_id, text in sorted({row for row in rows if None not in row}):
        for line_no, line in enumerate(text.split("\n")):
            is_near_duplicate = len(line) >= 20 and any(
                len(other) >= 20 and is_within(line, other, edits)
                for other in seen_lines
            )
            if line in seen_lines or is_near_duplicate and split_words(line):
                removed_by_doc.setdefault(doc_id, []).append(line_no)
            if split_words(line):
                seen_lines.add(line)
    expected = []
    for doc_id, text in rows:
        removed_lines = set(removed_by_doc.get(doc_id, []))
        text = text and "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if line_no not in removed_lines
        )
        expected.append(
            {"doc_id": doc_id, "text": text, "removed_lines": sorted(removed_lines)}
        )
    return expected


@pytest.mark.parametrize("edits", [0, 1, 2, 5])
def test_banded_distance_matches_full_levenshtein(spark, edits):
    rng = random.Random(edits)
    texts = ["".join(rng.choices("aab😀", k=rng.randint(0, 80))) for _ in range(600)]
    rows = [
        (text, apply_random_edits(rng, text, rng.randint(0, edits + 4)))
        for text in texts
    ]
    pairs_df = frame(spark, rows, "a string, b string")
    a, b = col("a"), col("b")
    sketch_filter = sketches_may_match(
        bigram_parity_sketch(a), bigram_parity_sketch(b), edits
    )
    results = pairs_df.select(
        levenshtein(a, b) <= edits, within_edit_distance(a, b, edits), sketch_filter
    ).collect()
    assert {(expected, banded) for expected, banded, _ in results} == {
        (True, True),
        (False, False),
    }
    assert all(passes_filter for expected, _, passes_filter in results if expected)


@pytest.mark.parametrize("edits, tile_lines", [(2, 5), (3, 512)])
def test_removed_lines_match_brute_force(spark, edits, tile_lines):
    rng = random.Random(edits)
    base_lines = [random_text(rng, num_words) for num_words in (2, 4, 5, 5, 12, 40)] + [
        "a" * 22,
        "",
        "  ",
    ]
    long_line = random_text(rng, 20_000)
    texts = [
        "\n".join(
            apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 6))
            for _ in range(6)
        )
        for _ in range(50)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_line,
        f"é{long_line}!",
        "again\n" * 20_000,
    ]
    rows = [
        (i * 2**33 - 5, text) for i, text in enumerate(rng.sample(texts, len(texts)))
    ]
    rows += [(3, "only here\nonly here"), (3, "only here\nonly here"), (None, texts[0])]

    docs = documents(spark, rows, "line", "key", "count", "removed_lines")
    result_df = remove_repeated_lines(docs, edits, tile_lines=tile_lines)
    assert result_df.columns == docs.columns
    assert_same_rows(
        records(result_df.select("doc_id", "text", "removed_lines")),
        brute_force_dedup(rows, edits),
    )


def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(0)
    names = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(300)
    ]
    template = (
        "This page was last changed by {}, and then approved for all readers by {}."
    )
    lines = [template.format(name[:6], name[6:]) for name in names]
    rows = list(
        enumerate(
            lines
            + [apply_random_edits(rng, line, rng.randint(1, 3)) for line in lines[:100]]
        )
    )
    original_recut, bucket_dfs = line_dedup._recut, []
    monkeypatch.setattr(
        line_dedup,
        "_recut",
        lambda *args: bucket_dfs.append(original_recut(*args)) or bucket_dfs[0],
    )

    assert_same_rows(
        records(remove_repeated_lines(documents(spark, rows), tile_lines=16)),
        brute_force_dedup(rows, 2),
    )
    assert bucket_dfs[0].agg(F.max("count")).first()[0] < len(lines) / 10


@pytest.fixture
def tallies(monkeypatch) -> list:
    """Record the number of shuffled rows and candidate pairs in each comparison round."""
    original_matched = line_dedup._matched
    round_counts = []

    def matched_spy(candidates_df, group_columns, edits):
        pair_count = F.count("visited") * F.count("tile")
        group_counts_df = candidates_df.groupBy("key", *group_columns).agg(
            F.count("*").alias("rows"), pair_count.alias("pairs")
        )
        round_counts.append(
            group_counts_df.agg(
                zeroifnull(F.sum("rows")), zeroifnull(F.sum("pairs"))
            ).first()
        )
        return original_matched(candidates_df, group_columns, edits)

    monkeypatch.setattr(line_dedup, "_matched", matched_spy)
    return round_counts


def make_numbered_lines(count: int) -> list[tuple]:
    order_numbers = random.Random(0).sample(range(1_000, 10_000), count)
    return [
        (doc_id, f"Your order {number} has left the depot.")
        for doc_id, number in enumerate(order_numbers)
    ]


def test_work_on_numbered_lines_scales_roughly_linearly(spark, tallies):
    def count_shuffled_rows_and_pairs(num_lines: int) -> list[int]:
        rows = make_numbered_lines(num_lines)
        tallies.clear()
        assert_same_rows(
            records(remove_repeated_lines(documents(spark, rows), tile_lines=8)),
            brute_force_dedup(rows, 2),
        )
        return list(map(sum, zip(*tallies)))

    assert all(
        large <= 6 * small
        for small, large in zip(
            count_shuffled_rows_and_pairs(500), count_shuffled_rows_and_pairs(2_000)
        )
    )


def test_mean_candidate_pairs_per_numbered_line_is_below_tile_size(spark, tallies):
    rows = make_numbered_lines(1_500)
    assert_same_rows(
        records(remove_repeated_lines(documents(spark, rows))),
        brute_force_dedup(rows, 2),
    )
    assert (
        sum(pair_count for _, pair_count in tallies) < len(rows) * line_dedup.TILE_LINES
    )


def test_empty_table(spark):
    assert records(remove_repeated_lines(documents(spark, []))) == []


def test_query_matches_brute_force_on_corpus(spark, nothing_is_small):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_records(data_dir("sf0.001"), "documents")
    ]
    result_df = queries.line_dedup(spark, data_dir("sf0.001")).select(
        "doc_id", "text", "removed_lines"
    )
    assert_same_rows(records(result_df), brute_force_dedup(rows, 2))
