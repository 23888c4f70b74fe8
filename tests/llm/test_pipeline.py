"""Tests that each corpus pipeline stage is applied and that clean documents are retained."""

import random
from collections import Counter
from itertools import accumulate
from string import ascii_lowercase

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import documents, random_text, perturb_words
from tests.support import data_dir, records
from ticketloom.scaling.storage import (
    glob_paths,
    materialize,
    save_table,
    new_scratch_path,
)


def test_all_stages_are_applied(spark, tmp_path):
    corpus = pq.read_table(f"{data_dir('sf0.001')}/documents.parquet")
    english_words = " ".join(
        row["text"] for row in corpus.to_pylist() if row["lang"] == "en"
    ).split()
    # Build synthetic documents from the corpus vocabulary.
    synthetic_texts = (
        " ".join(random.Random(size).choices(english_words, k=size))
        for size in (90, 91, 92, 30_000)
    )
    first, second, third, long_text = synthetic_texts
    injected = {
        1000: None,
        1001: "",
        1002: "1234 5678",
        1003: first,
        1004: first,
        1005: f"{first[:-1]}?!\n{second}",
        1006: third,
        1007: f"{third} and some more words",
        1008: long_text,
    }
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*injected.items(), (1008, long_text), (None, second)]
    ]
    table = pa.concat_tables([corpus, pa.Table.from_pylist(rows, corpus.schema)])
    pq.write_table(
        table.append_column("score", table["doc_id"]), tmp_path / "documents.parquet"
    )

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert (
            name == "sentencepiece"
            or docs.toArrow().schema.types == corpus.schema.types
        )
        outputs.append(records(docs))
    identified, cleaned, deduplicated = (
        {row["doc_id"]: row["text"] for row in output} for output in outputs[:3]
    )
    mixed, encoded = (
        Counter(row["doc_id"] for row in output) for output in outputs[3:]
    )

    assert (
        injected.keys() - identified.keys() == {1000, 1001, 1002}
        and len(identified) > 0.95 * corpus.num_rows
    )
    assert 1004 not in cleaned and (cleaned[1003], cleaned[1005]) == (first, second)
    assert 1007 in cleaned and injected.keys() & deduplicated.keys() == {
        1003,
        1005,
        1006,
        1008,
    }
    assert (
        mixed.keys() <= deduplicated.keys() and 2 in mixed.values() and mixed == encoded
    )
    assert all(row["round_trip"] and row["n_tokens"] for row in outputs[-1])


@pytest.mark.parametrize(
    "name, expected",
    [
        ("language_id", {3: 2, 4: 1, 5: 1, None: 1}),
        ("line_dedup", {3: 2, 5: 1, 6: 1, None: 1}),
        ("jaccard_join", {1: 1, 2: 1, 3: 1, 5: 1, 6: 1, None: 1}),
        ("source_mix", {3: 4, 4: 2, 5: 1, 6: 2, None: 2}),
        ("sentencepiece", {1: 1, 2: 1, 3: 2, 4: 1, 5: 1, 6: 1, None: 1}),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, name, expected):
    # Synthetic rows: nulls in every column, empty text, a duplicate row, duplicate text, long text and text without letters.
    duplicate_row = (3, "the same words", "en", None, None)
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        duplicate_row,
        duplicate_row,
        (4, *duplicate_row[1:]),
    ]
    rows += [
        (5, "long " * 200_000, None, "b", 10**6),
        (6, "12 34", "en", "a", 5),
        (None, "no id", None, "a", 5),
    ]
    conflicting_columns = (
        "score",
        "lang_pred",
        "removed_lines",
        "component_id",
        "count",
        "key",
        "size",
        "token_ids",
    )
    docs = documents(
        spark,
        rows,
        *conflicting_columns,
        schema=", lang string, source string, n_chars bigint",
    )
    assert (
        Counter(
            row["doc_id"]
            for row in records(dict(corpus_pipeline.STAGES)[name](spark, docs, ""))
        )
        == expected
    )


def make_corpus_df(spark, output_dir, rows):
    """Save (text, lang, source) rows as the `documents` table in `output_dir` and return it."""
    rows_with_ids = [(doc_id, *row, len(row[0])) for doc_id, row in enumerate(rows)]
    docs = documents(
        spark, rows_with_ids, schema=", lang string, source string, n_chars bigint"
    )
    return save_table(docs, f"{output_dir}/documents.parquet")


@pytest.mark.parametrize("languages", [12, 30])
def test_clean_documents_are_retained_when_many_languages_share_an_alphabet(
    spark, tmp_path, languages
):
    rng, rows = random.Random(languages), []
    for language in range(languages):
        # Each synthetic language has its own syllables, with one to three per word.
        syllables = [
            "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 3)))
            for _ in range(30)
        ]
        words = [
            "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(300)
        ]
        rows += [
            (" ".join(rng.choices(words, k=rng.randint(30, 150))), str(language), "a")
            for _ in range(40)
        ]
    rows += [
        (" ".join(rows[offset + 40 * n][0][:150] for n in range(4)), None, "a")
        for offset in range(20)
    ]
    filtered = corpus_pipeline.keep_known_languages(
        spark, make_corpus_df(spark, tmp_path, rows), str(tmp_path)
    )
    counts_by_is_clean = Counter(row["lang"] is not None for row in records(filtered))
    assert (
        counts_by_is_clean[True] >= 0.98 * 40 * languages
        and not counts_by_is_clean[False]
    )


def test_near_duplicates_leave_no_fragments_after_line_dedup(spark, tmp_path):
    rng = random.Random(0)
    originals = [" \n".join(random_text(rng, 60) for _ in range(8)) for _ in range(20)]
    near_duplicates = [
        perturb_words(rng, text, n_edits) for text in originals for n_edits in (1, 8)
    ]
    docs = make_corpus_df(
        spark, tmp_path, [(text, "en", "a") for text in originals + near_duplicates]
    )
    line_deduplicated = materialize(
        corpus_pipeline.drop_repeated_lines(spark, docs, str(tmp_path))
    )
    deduplicated = records(
        corpus_pipeline.drop_near_duplicates(spark, line_deduplicated, str(tmp_path)),
        "doc_id",
    )
    assert (
        line_deduplicated.count() > 50
        and [row["text"] for row in deduplicated] == originals
    )


def test_duplicate_group_keeps_next_document_when_first_was_dropped_upstream(
    spark, tmp_path
):
    text = random_text(random.Random(0), 80)
    docs = make_corpus_df(spark, tmp_path, [(text, "en", "a")] * 3)
    first_id, second_id, _ = (row["doc_id"] for row in records(docs, "doc_id"))
    deduplicated = corpus_pipeline.drop_near_duplicates(
        spark, docs.filter(f"doc_id != {first_id}"), str(tmp_path)
    )
    assert [row["doc_id"] for row in records(deduplicated)] == [second_id]


def test_output_follows_source_weights_throughout_and_scratch_tables_are_cleaned_up(
    spark, tmp_path
):
    rng = random.Random(1)
    weights = {"a": 3, "b": 1, "c": 2}
    make_corpus_df(
        spark,
        tmp_path,
        [(random_text(rng, 200), "en", source) for source in "aaabbcc" * 100],
    )
    scratch_glob = f"{new_scratch_path(spark).rsplit('/', 1)[0]}/*"
    n_paths_before = len(glob_paths(spark, scratch_glob))
    rows = records(corpus_pipeline.run(spark, str(tmp_path)))
    assert len(glob_paths(spark, scratch_glob)) == n_paths_before + 1

    # A block holds about ten of these documents.
    for source, weight in weights.items():
        running_deviations = list(
            accumulate((row["source"] == source) - weight / 6 for row in rows)
        )
        assert max(running_deviations) - min(running_deviations) < 50
    assert (
        sum(
            row["doc_id"] == next_row["doc_id"] for row, next_row in zip(rows, rows[1:])
        )
        < 5
    )


def test_missing_tokenizer_fails_fast(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        corpus_pipeline.run(spark, "no/such/folder")


def test_unlabeled_corpus_retains_texts_containing_letters(spark):
    rows = [(1, "text", None, None, None), (2, "123", None, None, None)]
    docs = documents(spark, rows, schema=", lang string, source string, n_chars bigint")
    assert [
        row["doc_id"]
        for row in records(corpus_pipeline.keep_known_languages(spark, docs, ""))
    ] == [1]


def test_empty_corpus(spark, tmp_path):
    schema = pq.read_schema(f"{data_dir('sf0.001')}/documents.parquet")
    pq.write_table(schema.empty_table(), tmp_path / "documents.parquet")
    assert records(corpus_pipeline.run(spark, str(tmp_path))) == []
