"""Check that latent Dirichlet allocation recovers synthetic topics and finds coherent topics in real tickets."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    frame,
    records,
    read_table_records,
    write_tables,
)
from ticketloom.operators import topic_viewer
from ticketloom.operators.corpus import compute_corpus_stats
from ticketloom.operators.lda import LdaModel, fit_lda
from ticketloom.plans import lda

DOCUMENTS_SCHEMA = "ticket_id bigint, category string, terms array<string>"


@pytest.fixture(scope="module")
def planted(spark):
    """Return a synthetic corpus and its stats: two categories, each with two disjoint themes in a 3:1 document ratio."""
    rng = random.Random(5)
    themes = [(category, theme) for category in "xy" for theme in "aaab" * 30]
    rows = [
        (n, c, [f"{theme}{k}" for k in rng.sample(range(8), 5)])
        for n, (c, theme) in enumerate(themes)
    ]
    documents = frame(
        spark, [*rows, (1000, "x", []), (1001, "empty", [])], DOCUMENTS_SCHEMA
    )
    return documents, compute_corpus_stats(documents, "terms")


def check_and_get_top_terms(rows: list[dict]) -> list[list[str]]:
    """Assert that each topic's weights are probabilities in descending order, then return its top ten terms."""
    by_topic = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["rank"]):
        by_topic[row["topic"]].append(row)
    for ranked in by_topic.values():
        weights = [row["weight"] for row in ranked]
        assert (
            weights == sorted(weights, reverse=True)
            and weights[-1] > 0
            and sum(weights) <= 1 + 1e-9
        )
    return [[row["term"] for row in ranked[:10]] for ranked in by_topic.values()]


def count_coherent_topics(
    top_terms: list[list[str]], documents: list[list[str]]
) -> int:
    """Count the topics whose top terms co-occur at least 1.5 times as often as expected by chance."""
    doc_ids_by_term = defaultdict(set)
    for doc_id, terms in enumerate(documents):
        for term in terms:
            doc_ids_by_term[term].add(doc_id)

    def lift(terms):
        pairs = [
            (doc_ids_by_term[a], doc_ids_by_term[b]) for a, b in combinations(terms, 2)
        ]
        return (
            sum(len(a & b) for a, b in pairs)
            * len(documents)
            / sum(len(a) * len(b) for a, b in pairs)
        )

    return sum(lift(terms) >= 1.5 for terms in top_terms)


@pytest.fixture
def fitted_documents(monkeypatch):
    """Return a list that captures the documents a job passes to `fit_lda`."""
    captured = []

    def spy_fit_lda(documents, *args):
        captured.extend(records(documents))
        return fit_lda(documents, *args)

    monkeypatch.setattr(lda, "fit_lda", spy_fit_lda)
    return captured


def test_recovers_synthetic_topics_in_every_category(spark, planted, tmp_path):
    documents, corpus_stats = planted
    fit_lda(documents, corpus_stats, topics=2).save(str(tmp_path))
    model = LdaModel.load(spark, str(tmp_path))

    themes = {
        (row["category"], row["topic"], row["term"][0])
        for row in records(model.top_terms(8))
    }
    assert len(themes) == len({(category, theme) for category, _, theme in themes}) == 4
    for category in records(model.categories):
        dominant_topic = next(
            topic
            for name, topic, theme in themes
            if (name, theme) == (category["category"], "a")
        )
        assert category["prior"][dominant_topic] > category["prior"][1 - dominant_topic]

    mixed = frame(
        spark,
        [(1, "x", ["a1", "a2", "a3", "b1", "unseen"]), (2, "x", []), (3, "empty", [])],
        DOCUMENTS_SCHEMA,
    )
    inferred, empty_doc = records(model.transform(mixed), "ticket_id")
    assert all(
        ("x", topic, theme) in themes
        for topic, theme in zip(inferred["term_topics"], "aaaba", strict=True)
    )
    assert sum(inferred["mixture"]) == pytest.approx(1) == sum(empty_doc["mixture"])


def test_join_fallback_matches_broadcast_fit(planted):
    broadcast, joined = (
        fit_lda(*planted, topics=2, passes=2, max_broadcast_numbers=limit)
        for limit in (1000, 10)
    )
    assert_same_rows(records(joined.top_terms(16)), records(broadcast.top_terms(16)))
    assert_same_rows(
        *(
            records(model.categories.select("category", "prior"))
            for model in (joined, broadcast)
        )
    )


def test_global_topics_are_distinct_and_coherent(
    spark, medium_dir, tmp_path, fitted_documents
):
    rows = records(lda.lda_global(spark, medium_dir, str(tmp_path)))
    top_terms = check_and_get_top_terms(rows)
    documents = [row["terms"] for row in fitted_documents]
    assert (
        len(rows) == 130 and len({term for terms in top_terms for term in terms}) >= 50
    )
    assert count_coherent_topics(top_terms, documents) >= 7
    assert {(row["documents"], row["vocabulary"]) for row in rows} == {
        (len(documents), len(set().union(*documents)))
    }
    assert sum(
        row["share"] for row in read_table_records(tmp_path, "topic_shares")
    ) == pytest.approx(1)


def test_each_category_is_fitted_or_reported_as_skipped(
    spark, medium_dir, tmp_path, fitted_documents
):
    rows = records(lda.lda_by_category(spark, medium_dir, str(tmp_path)))
    skipped = {row["category"] for row in read_table_records(tmp_path, "skipped")}
    for category in {row["category"] for row in fitted_documents}:
        documents = [
            row["terms"] for row in fitted_documents if row["category"] == category
        ]
        category_rows = [row for row in rows if row["category"] == category]
        assert (category in skipped) == (len(documents) < 10) == (not category_rows)
        if len(documents) >= 200:
            top_terms = check_and_get_top_terms(category_rows)
            assert (
                len(category_rows) == 8 * 30
                and len({term for terms in top_terms for term in terms}) >= 25
            )
            assert count_coherent_topics(top_terms, documents) >= 3


def test_assigns_mixture_to_every_document_and_topic_to_every_term(spark, awkward_dir):
    rows = records(lda.lda_word_topics(spark, awkward_dir))
    assert len(rows) == sum(
        ticket["description"] is not None
        for ticket in read_table_records(awkward_dir, "tickets")
    )
    for row in rows:
        assert sum(row["mixture"]) == pytest.approx(1) and row["mixture"][
            row["topic"]
        ] == max(row["mixture"])
        assert len(row["term_topics"]) == len(row["terms"]) and set(
            row["term_topics"]
        ) <= set(range(13))


@pytest.mark.parametrize(
    "view",
    [topic_viewer.relevant_words, topic_viewer.salient_words, topic_viewer.divergences],
)
def test_per_category_view_matches_single_model_view(spark, view):
    rng = random.Random(8)
    rows = [
        (c, t, word, rng.randint(1, 50))
        for c in "xy"
        for t in range(3)
        for word in rng.sample("abcde", 3)
    ]
    counts = frame(
        spark, rows, "category string, topic bigint, word string, occurrences bigint"
    )
    expected = view(counts.filter("category = 'y'").drop("category"))
    assert_same_rows(
        records(view(counts).filter("category = 'y'").drop("category")),
        records(expected),
    )


def test_update_adds_new_documents_and_leaves_other_categories_unchanged(
    spark, planted
):
    model = fit_lda(*planted, topics=2)
    rows = [(n, "x", ["b0", "b1", "b1", "unseen"]) for n in range(60)] + [
        (60, "x", []),
        (61, "other", ["a1"]),
    ]
    documents = model.known_terms(
        frame(spark, rows, DOCUMENTS_SCHEMA).withColumnRenamed("terms", "tokens")
    )
    broadcast, joined = (
        model.updated(documents, 1, 30, max_broadcast_numbers=limit)
        for limit in (1000, 10)
    )
    assert_same_rows(records(joined.term_weights()), records(broadcast.term_weights()))
    assert_same_rows(
        *(
            records(m.categories.select("category", "prior"))
            for m in (joined, broadcast)
        )
    )

    before, after = (
        {(r["category"], r["term"]): r["counts"] for r in records(m.terms)}
        for m in (model, broadcast)
    )
    for key, counts in before.items():
        assert sum(after[key]) - sum(counts) == pytest.approx(
            60 * (key in {("x", "b0"), ("x", "b1")}), abs=1e-6
        )
        assert np.argmax(after[key]) == np.argmax(counts) and (
            key[0] == "x" or after[key] == counts
        )
    assert dict(broadcast.categories.select("category", "documents").collect()) == {
        "x": 182,
        "y": 120,
    }


def best_log_likelihood(weights: np.ndarray, doc_terms: np.ndarray) -> float:
    """Return the log-likelihood of a document-term matrix given topic-term weights and best-fit document mixtures."""
    mixtures = np.ones((len(doc_terms), len(weights)))
    for _ in range(60):
        mixtures *= (
            (doc_terms / (mixtures @ weights))
            @ weights.T
            / doc_terms.sum(axis=1, keepdims=True)
        )
    return (doc_terms * np.log(mixtures @ weights)).sum()


def test_update_improves_fit_on_new_tickets_and_keeps_topics_stable(
    spark, medium_dir, fitted_documents, monkeypatch
):
    new_documents, updated = [], LdaModel.updated
    monkeypatch.setattr(
        LdaModel,
        "updated",
        lambda *args: new_documents.extend(records(args[1])) or updated(*args),
    )
    rows = records(lda.update_lda(spark, medium_dir), "topic", "term")
    terms = [row["term"] for row in rows if row["topic"] == 0]
    doc_freq = Counter()
    old, new = (
        np.array([row[name] for row in rows]).reshape(13, -1)
        for name in ("old_weight", "weight")
    )
    for document in new_documents:
        doc_freq.update(document["terms"])

    assert set(terms) == set().union(*(row["terms"] for row in fitted_documents))
    assert all(row["new_documents"] == doc_freq[row["term"]] for row in rows)
    assert new.min() > 0 and np.allclose([old.sum(axis=1), new.sum(axis=1)], 1)
    doc_terms = np.array(
        [np.isin(terms, row["terms"]) for row in new_documents if row["terms"]]
    )
    assert best_log_likelihood(new, doc_terms) > best_log_likelihood(old, doc_terms)
    assert (
        np.abs(new[:, None] - old).sum(axis=2).argmin(axis=1) == np.arange(13)
    ).all()
    top_terms = [
        [terms[index] for index in np.argsort(-weights)[:10]] for weights in new
    ]
    assert len(set().union(*top_terms)) >= 50
    assert (
        count_coherent_topics(
            top_terms, [row["terms"] for row in fitted_documents + new_documents]
        )
        >= 7
    )


def test_saved_model_can_be_updated_again_without_historical_tickets(
    spark, awkward_dir, tmp_path
):
    def get_weights(df, column):
        return [row[column] for row in records(df, "topic", "term")]

    unchanged = lda.update_lda(
        spark, awkward_dir, f"{tmp_path}/first", new_from="2030-01-01"
    )
    assert get_weights(unchanged, "old_weight") == get_weights(unchanged, "weight")

    tickets = [
        row | {"created": datetime(2030, 1, 2)}
        for row in read_table_records(awkward_dir, "tickets")[-50:]
    ]
    data_dir = write_tables(
        tmp_path / "data",
        tickets=tickets,
        lexicon=read_table_records(awkward_dir, "lexicon"),
    )
    updated = lda.update_lda(
        spark, data_dir, f"{tmp_path}/second", f"{tmp_path}/first/lda_model"
    )
    assert (
        get_weights(unchanged, "weight")
        == get_weights(updated, "old_weight")
        != get_weights(updated, "weight")
    )
    assert len(list(tmp_path.glob("second/lda_model/phrases/pass-*"))) == 2
