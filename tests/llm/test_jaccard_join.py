"""Test the Jaccard join, its prefix tree and connected components against brute-force implementations."""

import random
import re
import uuid
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_query_matches_sql,
    documents,
    make_overlapping_texts,
    random_text,
    perturb_words,
    split_words,
)
from tests.support import assert_same_rows, frame, records
from ticketloom.llm import jaccard_join, queries, queries_sql
from ticketloom.llm.buffers import lengths_to_offsets
from ticketloom.llm.components import EDGE_SCHEMA, connected_components
from ticketloom.llm.jaccard_join import near_duplicate_groups
from ticketloom.llm.prefix_tree import TokenSets, similar_sets

BLOCKS = st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=12)


def brute_force_components(edges: list[tuple]) -> dict:
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_groups(rows: list[tuple], percent: int) -> list[dict]:
    shingle_sets = []
    for doc_id, text in rows:
        words = tuple(
            split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        )
        shingle_sets.append(
            (
                doc_id,
                {words[start : start + 5] for start in range(max(len(words) - 4, 1))}
                - {()},
            )
        )
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    pairs = (
        (i, j, len(a & b), len(a) + len(b))
        for (i, a), (j, b) in combinations(candidates, 2)
    )
    roots = brute_force_components(
        [
            (i, j)
            for i, j, overlap, total in pairs
            if 100 * overlap >= percent * (total - overlap)
        ]
    )
    return [
        {"doc_id": i, "n_shingles": len(shingles), "component_id": roots.get(i, i)}
        for i, shingles in shingle_sets
    ]


@settings(max_examples=200, deadline=None)
@given(BLOCKS, BLOCKS, st.sampled_from([30, 50, 80, 100]))
def test_prefix_tree_finds_exactly_the_similar_pairs(indexed, probes, percent):
    def to_token_sets(sets):
        sizes = np.array([len(tokens) for tokens in sets])
        return TokenSets(
            np.concatenate([sorted(tokens) for tokens in sets]),
            lengths_to_offsets(sizes),
            sizes,
        )

    actual = {
        (i, j)
        for i, matches in similar_sets(
            to_token_sets(indexed), to_token_sets(probes), percent
        )
        for j in matches
    }
    pairs = [(i, j, a, b) for i, a in enumerate(indexed) for j, b in enumerate(probes)]
    assert actual == {
        (i, j) for i, j, a, b in pairs if 100 * len(a & b) >= percent * len(a | b)
    }


@pytest.mark.parametrize(
    "percent, layout", [(80, {}), (80, {"shard_bytes": 6_000, "tile_sets": 4})]
)
def test_groups_match_brute_force(spark, percent, layout):
    words = [f"w{i}" for i in range(200)]
    # Adjacent windows share 40 of 50 shingles, exactly meeting the threshold; the last window falls just below it.
    sliding_windows = [
        " ".join(words[start : start + 49]) for start in [*range(0, 100, 5), 101]
    ]
    rows = [
        (i * 2**33 - 5, text)
        for i, text in enumerate(make_overlapping_texts(len(layout)) + sliding_windows)
    ]
    rows += [rows[3], rows[-1], (None, sliding_windows[0])]
    docs = documents(spark, rows, "content", "tokens", "group", "component_id")
    assert_same_rows(
        records(near_duplicate_groups(docs, percent=percent, **layout)),
        brute_force_groups(rows, percent),
    )


def test_work_is_linear_for_large_duplicate_group_and_shared_template(
    spark, tmp_path, monkeypatch
):
    def similar_sets_spy(indexed, probes, percent):
        (tmp_path / uuid.uuid4().hex).write_text(
            str(len(indexed.sizes) + len(probes.sizes))
        )
        return similar_sets(indexed, probes, percent)

    rng = random.Random(0)
    base_text = random_text(rng, 300)
    template = random_text(rng, 90)
    pages = [f"{template} {random_text(rng, 50)}" for _ in range(300)]
    texts = (
        [perturb_words(rng, base_text, 2) for _ in range(600)]
        + pages
        + [f"{page} again" for page in pages]
    )
    monkeypatch.setattr(jaccard_join, "similar_sets", similar_sets_spy)
    actual = records(
        near_duplicate_groups(documents(spark, list(enumerate(texts))), tile_sets=16),
        "doc_id",
    )

    assert [row["component_id"] for row in actual] == [0] * 600 + [*range(600, 900)] * 2
    assert sum(int(path.read_text()) for path in tmp_path.iterdir()) < 6 * len(texts)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_tables_without_words(spark, rows):
    assert_same_rows(
        records(near_duplicate_groups(documents(spark, rows))),
        brute_force_groups(rows, 80),
    )


def test_components_spanning_multiple_tasks(spark):
    nodes = random.Random(1).sample(range(-50, 1000), 90)
    edges = [*zip(nodes[:20], nodes[1:21]), *((nodes[30], node) for node in nodes[31:])]
    result_df = connected_components(
        frame(spark, edges, EDGE_SCHEMA), links_per_task=40
    )
    expected = [
        {"node": node, "root": root}
        for node, root in brute_force_components(edges).items()
        if node != root
    ]
    assert_same_rows(records(result_df), expected)


def test_query_matches_reference_sql(spark):
    assert_query_matches_sql(
        spark, queries.jaccard_join, queries_sql.NEAR_DUPLICATE_GROUPS
    )
