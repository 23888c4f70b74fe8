"""Test the GRU's gradients, and language identification on held-out and edge-case rows."""

import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import documents, random_text
from tests.support import data_dir, records, read_table_records
from ticketloom.llm import gru, queries
from ticketloom.llm.language_id import (
    fit_language_model,
    identify_language,
    label_passages,
)

# Two synthetic languages with the same letters in reverse order, so only a sequence-aware model can distinguish them.
FORWARDS, BACKWARDS = "abc" * 40, "cba" * 40


def make_labelled_df(spark, rows, *conflicting_columns):
    return documents(spark, rows, *conflicting_columns, schema=", lang string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, FORWARDS, "fw"),
        (2, BACKWARDS, "bw"),
        (None, random_text(random.Random(0), 200, "xyzñ"), "xy"),
    ]
    unusable_rows = [(4, None, "none"), (5, "123", "digits"), (6, "q", None)]
    return fit_language_model(make_labelled_df(spark, [*rows, rows[0], *unusable_rows]))


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(weights.astype(float) for weights in gru.Network.untrained(3, 4, rng))
    )
    windows = rng.integers(4, size=(9, 5))
    labels = np.array([0, 1, 2, 1, 0])
    windows[6:, 1] = gru.PAD
    loss, gradients = network.gradients(windows, labels)
    for name, gradient in gradients._asdict().items():
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        perturbed_loss, _ = network._replace(
            **{name: getattr(network, name) + perturbation}
        ).gradients(windows, labels)
        assert perturbed_loss - loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def reference_probabilities(network: gru.Network, window: bytes) -> np.ndarray:
    logits = np.tile(network.bias.ravel(), (len(window), 1)).astype(float)
    for direction, timesteps in enumerate(
        [range(len(window)), reversed(range(len(window)))]
    ):
        state = np.zeros(network.drive.shape[-1])
        for t in timesteps:
            input_proj = network.drive[:, direction * 257 + window[t]]
            hidden_proj = state @ network.recurrent[:, direction]
            update_gate, reset_gate = np.clip(input_proj[:2] + hidden_proj[:2], 0, 1)
            state = (1 - update_gate) * state + update_gate * np.tanh(
                input_proj[2] + reset_gate * hidden_proj[2]
            )
            logits[t] += network.output[direction] @ state
    return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)


def test_pooled_probabilities_match_reference_forward_pass(model):
    texts = [text.encode() for text in ("a", FORWARDS, f"{BACKWARDS} xyñ" * 3)]
    for text, pooled_probs in zip(texts, model.pooled(pa.array(texts))):
        window_probs = [
            reference_probabilities(model.network, text[start : start + 64])
            for start in range(0, len(text), 64)
        ]
        assert pooled_probs == pytest.approx(
            np.vstack(window_probs).mean(axis=0), abs=1e-4
        )


def test_tie_resolves_to_first_language(spark, model):
    uniform_network = model.network._replace(
        output=0 * model.network.output, bias=0 * model.network.bias
    )
    assert (
        identify_language(
            documents(spark, [(1, FORWARDS)]), replace(model, network=uniform_network)
        )
        .first()
        .lang_pred
        == "bw"
    )


def test_training_ignores_null_texts_and_samples_across_long_text(spark):
    rows = [
        (1, "x" * 300_000 + "y" * 300_000, "long"),
        (2, "z" * 100, "short"),
        *[(3, "q" * 100, "copied")] * 500,
    ]
    null_text_df = spark.range(10, 400_000).selectExpr(
        "id", "cast(null as string)", "'short'"
    )
    model = fit_language_model(
        make_labelled_df(spark, rows).union(null_text_df),
        max_documents=3,
        max_bytes=30_000,
    )
    result_df = identify_language(
        documents(spark, [(i, letter * 50) for i, letter in enumerate("xyzq")]), model
    )
    assert [row["lang_pred"] for row in records(result_df, "doc_id")] == [
        "long",
        "long",
        "short",
        "copied",
    ]


def test_edge_case_rows(spark, model):
    texts = [
        FORWARDS,
        BACKWARDS,
        FORWARDS,
        "ñ" * 30,
        None,
        "",
        "12 !? 😀",
        FORWARDS * 100 + BACKWARDS * 3000,
    ]
    rows = [(doc_id, text, "wrong") for doc_id, text in enumerate(texts)]
    actual = records(
        identify_language(
            make_labelled_df(spark, rows, "score", "lang_pred", "lot"), model
        ),
        "doc_id",
    )
    assert model.languages == ["bw", "fw", "xy"]
    assert [row["lang_pred"] for row in actual] == [
        "fw",
        "bw",
        "fw",
        "xy",
        "und",
        "und",
        "und",
        "bw",
    ]
    assert all(
        row["score"] == 0 if row["lang_pred"] == "und" else 0.8 < row["score"] <= 1
        for row in actual
    )
    assert actual[0]["score"] == actual[2]["score"] and actual[0]["lot"] == "extra"


def test_mixed_text_score_is_fraction_in_dominant_language(spark, model):
    (prediction,) = records(
        identify_language(
            documents(spark, [(None, FORWARDS * 30 + BACKWARDS * 70)]), model
        )
    )
    assert prediction["lang_pred"] == "bw" and prediction["score"] == pytest.approx(
        0.7, abs=0.05
    )


def test_passages_split_on_language_change_but_ignore_short_spans(spark, model):
    first_passage = f"{FORWARDS}. cbacbacba! {FORWARDS}\n\n"
    second_passage = f"{BACKWARDS}. " * 2000
    texts = [
        f"{first_passage}{second_passage}{'ñ' * 40}",
        FORWARDS,
        FORWARDS,
        None,
        "",
        "12. 34",
    ]
    actual = records(
        label_passages(documents(spark, list(enumerate(texts)), "passages"), model),
        "doc_id",
    )
    multilingual = [("fw", first_passage), ("bw", second_passage), ("xy", "ñ" * 40)]
    monolingual = [("fw", FORWARDS)]
    labelled_texts = [
        [(passage["lang"], passage["text"]) for passage in row["passages"]]
        for row in actual
    ]
    assert labelled_texts == [multilingual, monolingual, monolingual, [], [], []]
    assert all(
        0.7 < passage["score"] <= 1 for row in actual for passage in row["passages"]
    )


def test_empty_training_data(spark):
    empty_df = make_labelled_df(spark, [])
    model = fit_language_model(empty_df)
    assert (
        records(identify_language(empty_df, model))
        == records(label_passages(empty_df, model))
        == []
    )
    undetermined_row, null_text_row = records(
        label_passages(documents(spark, [(1, "text"), (2, None)]), model), "doc_id"
    )
    assert (undetermined_row["passages"], null_text_row["passages"]) == (
        [{"lang": "und", "score": 0, "text": "text"}],
        [],
    )
    (prediction,) = records(identify_language(documents(spark, [(1, "text")]), model))
    assert (prediction["lang_pred"], prediction["score"]) == ("und", 0)


def test_held_out_accuracy_on_corpus(spark):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in read_table_records(data_dir("sf0.01"), "documents")
    }
    predictions = records(queries.language_id(spark, data_dir("sf0.01")))
    assert len(predictions) == len(true_labels)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        > 0.97
    )
