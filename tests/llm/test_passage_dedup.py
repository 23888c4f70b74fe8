"""Tests for suffix-array and substring deduplication against brute-force references."""

import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_query_matches_sql,
    documents,
    make_overlapping_texts,
    split_words,
)
from tests.support import assert_same_rows, data_dir, records, read_table_records
from ticketloom.llm import queries, queries_sql
from ticketloom.llm.buffers import flatten
from ticketloom.llm.collection_bwt import iter_sorted_suffixes
from ticketloom.llm.shards import ShardedCorpus
from ticketloom.llm.substring_dedup import remove_repeated_windows
from ticketloom.llm.suffix_dedup import remove_earlier_passages

CONFLICTING_COLUMNS = ["shard", "receiver", "records", "spans", "kept", "n_removed"]
SHARD_CONFIGS = [{}, {"shard_bytes": 6_000, "hot_runs": 4}]
COLLECTIONS = st.lists(
    st.lists(st.sampled_from(b"\x00a\xff"), max_size=9).map(bytes),
    min_size=1,
    max_size=8,
)


def make_edge_case_rows(seed: int) -> list[tuple]:
    rows = [
        (i * 2**33 - 5, text) for i, text in enumerate(make_overlapping_texts(seed))
    ]
    duplicate_row = (7, " ".join(f"repeated{i}" for i in range(40)))
    return [*rows, duplicate_row, duplicate_row, (None, "x" * 60), (None, None)]


def mask_to_spans(covered: set[int]) -> list[dict]:
    starts, ends = (
        sorted(pos for pos in covered if pos + step not in covered) for step in (-1, 1)
    )
    return [{"start": start, "stop": end + 1} for start, end in zip(starts, ends)]


def brute_force_passage_dedup(rows: list[tuple], width: int) -> list[dict]:
    texts = [
        (doc_id, np.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = {}
    for _, sort_key, data in sorted(texts, key=lambda row: -row[1]):
        first_seen.update(
            (data[pos : pos + width], sort_key) for pos in range(len(data) - width + 1)
        )
    expected = []
    for doc_id, sort_key, data in texts:
        starts = [
            pos
            for pos in range(len(data) - width + 1)
            if first_seen[data[pos : pos + width]] < sort_key
        ]
        covered = {pos for start in starts for pos in range(start, start + width)}
        deduplicated = bytes(
            byte for pos, byte in enumerate(data) if pos not in covered
        )
        counts = {"doc_id": doc_id, "n_bytes": len(data), "n_removed": len(covered)}
        expected.append(
            {**counts, "spans": mask_to_spans(covered), "kept": deduplicated}
        )
    return expected


def brute_force_window_dedup(rows: list[tuple], width: int) -> list[dict]:
    texts = [(doc_id, tuple(split_words(text))) for doc_id, text in rows]
    window_counts = Counter(
        words[pos : pos + width]
        for _, words in texts
        for pos in range(len(words) - width + 1)
    )
    expected = []
    for doc_id, words in texts:
        starts = [
            pos
            for pos in range(len(words) - width + 1)
            if window_counts[words[pos : pos + width]] > 1
        ]
        covered = {pos for start in starts for pos in range(start, start + width)}
        deduplicated = " ".join(
            word for pos, word in enumerate(words) if pos not in covered
        )
        counts = {"doc_id": doc_id, "n_words": len(words), "n_removed": len(covered)}
        expected.append(
            {**counts, "spans": mask_to_spans(covered), "text": deduplicated}
        )
    return expected


@settings(max_examples=40, deadline=None)
@given(COLLECTIONS, st.integers(1, 30))
def test_suffixes_are_sorted_with_correct_lcp_lengths(
    tmp_path_factory, texts, block_rows
):
    work_dir = tmp_path_factory.mktemp("transform")
    data, offsets = flatten(pa.array(texts, pa.binary()))
    rows = np.concatenate(
        list(iter_sorted_suffixes(data, offsets, str(work_dir), block_rows))
    )
    expected = sorted(
        (text[pos:], text_idx, offsets[text_idx] + pos, text[pos - 1] + 1 if pos else 0)
        for text_idx, text in enumerate(texts)
        for pos in range(len(text) + 1)
    )
    lcp_lengths = [0] + [
        len(os.path.commonprefix([a[0], b[0]])) for a, b in zip(expected, expected[1:])
    ]
    assert rows.tolist() == [
        (symbol, length, pos)
        for (_, _, pos, symbol), length in zip(expected, lcp_lengths)
    ]
    assert not list(work_dir.iterdir())


@pytest.mark.parametrize("layout", SHARD_CONFIGS)
def test_passage_dedup_matches_brute_force(spark, layout):
    rows = make_edge_case_rows(len(layout))
    result = remove_earlier_passages(
        documents(spark, rows, *CONFLICTING_COLUMNS), **layout
    )
    assert_same_rows(records(result), brute_force_passage_dedup(rows, 50))


@pytest.mark.parametrize(
    "window, layout",
    [(35, SHARD_CONFIGS[0]), (35, SHARD_CONFIGS[1]), (3, SHARD_CONFIGS[1])],
)
def test_window_dedup_matches_brute_force(spark, window, layout):
    rows = make_edge_case_rows(window + len(layout))
    result = remove_repeated_windows(
        documents(spark, rows, *CONFLICTING_COLUMNS),
        window,
        keep_spacing=False,
        **layout,
    )
    assert_same_rows(records(result), brute_force_window_dedup(rows, window))


def test_window_dedup_preserves_whitespace(spark):
    rows = [(1, " Top\n\nx y z\tend.\n"), (2, "x  y z"), (3, None)]
    result = remove_repeated_windows(documents(spark, rows), window=3)
    assert [row["text"] for row in records(result, "doc_id")] == [
        "Top\n\nend.\n",
        "",
        "",
    ]


@pytest.mark.parametrize("operator", [remove_earlier_passages, remove_repeated_windows])
def test_handles_empty_input_and_missing_text(spark, operator):
    assert records(operator(documents(spark, []))) == []
    assert [
        row["n_removed"]
        for row in records(operator(documents(spark, [(1, None), (2, "")])))
    ] == [0, 0]


def test_suffix_array_query_matches_brute_force_on_corpus(spark):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_records(data_dir("sf0.001"), "documents")
    ]
    expected = brute_force_passage_dedup(rows, 50)
    for row in expected:
        row.update(
            spans=len(row["spans"]), kept=hashlib.sha256(row["kept"]).hexdigest()
        )
    assert_same_rows(
        records(queries.suffix_array_dedup(spark, data_dir("sf0.001"))), expected
    )
    assert any(0 < row["n_removed"] < row["n_bytes"] for row in expected)


def test_substring_query_matches_sql(spark):
    assert_query_matches_sql(
        spark, queries.substring_dedup, queries_sql.WINDOW_DEDUPLICATED_DOCS
    )


def test_cross_shard_message_count_scales_linearly_for_large_corpus(spark):
    def count_messages(n_rows: int) -> int:
        return (
            ShardedCorpus(
                spark.range(n_rows).selectExpr(
                    "id AS doc_id", "repeat('x', 936) AS text"
                ),
                1_000,
            ).count
            ** 2
        )

    assert count_messages(6 * 300) <= 6.1 * count_messages(300)
