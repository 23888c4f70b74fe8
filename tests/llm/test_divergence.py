"""Test the source divergence audit against a pure-Python reference implementation."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_query_matches_sql,
    documents,
    random_text,
)
from tests.support import assert_same_rows, records
from ticketloom.llm import divergence, queries, queries_sql
from ticketloom.llm.divergence import audit_sources


def make_corpus_df(spark, rows):
    return documents(
        spark,
        rows,
        "term",
        "count",
        "part",
        "shard",
        schema=", lang string, source string",
    )


def brute_force_audit(rows: list[tuple]) -> list[dict]:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def smoothed_distribution(counts: Counter, vocab: list[str]) -> dict:
        total = sum(counts[term] + 2 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocab}

    def term_divergence(p: int, q: int) -> int:
        return (p - q) ** 2 // (p + q)

    expected = []
    for lang, sources in term_counts.items():
        vocab = [term for term, doc_freq in doc_freqs[lang].items() if doc_freq >= 10]
        q, source_dists = smoothed_distribution(
            sum(sources.values(), Counter()), vocab
        ), {name: smoothed_distribution(sources[name], vocab) for name in sources}
        for source, p in source_dists.items():
            pairs = {
                other: sum(term_divergence(p[t], source_dists[other][t]) for t in vocab)
                for other in source_dists.keys() - {source}
            }
            terms = {
                t: term_divergence(p[t], q[t])
                for t in vocab
                if sources[source][t] and p[t] > q[t]
            }
            for part, scores, limit in (("pair", pairs, None), ("term", terms, 10)):
                ranked = enumerate(
                    sorted(scores, key=lambda item: (-scores[item], item.encode()))[
                        :limit
                    ],
                    1,
                )
                expected += [
                    dict(enumerate((lang, source, part, item, scores[item], rank)))
                    for rank, item in ranked
                ]
    return expected


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["B", "é", "😀", "\uffee", "", None]
    texts = [
        random_text(rng, rng.randint(1, 60), "aAbÉé1-") for _ in range(300)
    ] + EDGE_CASE_TEXTS * 12
    rows = [
        (text, rng.choice(["en", "de", None]), rng.choice(sources)) for text in texts
    ]
    tied_terms = " ".join(f"tie{letter}" for letter in "abcdefgh😀\uffeeé")
    rows += [(tied_terms, "en", "ties")] * 10 + [
        (random_text(rng, 900_000, "ab"), "de", "long"),
        (None, "en", "mute"),
    ]
    rows += [("too rare", "fr", source) for source in "abc"] + [
        ("alone", "es", "a")
    ] * 10
    return [(None, *row) for row in rows]


def test_audit_matches_brute_force(spark, rows):
    assert_same_rows(
        records(audit_sources(make_corpus_df(spark, rows))), brute_force_audit(rows)
    )


def test_result_is_independent_of_shard_and_block_size(spark, rows, nothing_is_small):
    result_df = audit_sources(
        make_corpus_df(spark, rows).repartition(5), shard_terms=5, block_sources=2
    )
    assert_same_rows(records(result_df), brute_force_audit(rows))


def test_parts_per_billion_is_exact_for_large_counts():
    counts = [2, 10**13 + 7, 3 * 10**14 + 1]
    total = 3 * 10**14 + 1
    assert divergence._to_parts_per_billion(np.array(counts), total).tolist() == [
        1 + 10**9 * count // total for count in counts
    ]


def test_empty_table(spark):
    assert records(audit_sources(make_corpus_df(spark, []))) == []


def test_query_matches_reference_sql(spark):
    assert_query_matches_sql(
        spark, queries.source_divergence, queries_sql.SOURCE_DIVERGENCES
    )
