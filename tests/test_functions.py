"""Tests for column functions against hand-computed or pure-Python reference results. All text is synthetic."""

import math
import random
import time
from collections import Counter
from datetime import date, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct, transform

from tests.support import evaluate_expression
from ticketloom.functions import (
    arrays,
    cleaning,
    dates,
    dirichlet,
    prompts,
    replies,
    text,
    vectors,
)
from ticketloom.functions.cleaning import EmailSignature

FEW_EXAMPLES = settings(max_examples=4, deadline=None, database=None, derandomize=True)
SIGNATURE = EmailSignature("Ann O. Nym", "Lead", "Acme (East) Inc.")


def check(spark, expression, expected: dict) -> None:
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, list(expected))))
        == expected
    )


def test_strip_and_has_text_agree_on_unicode_whitespace(spark):
    expected = {
        f"{text.WHITE_SPACE}a  b{text.WHITE_SPACE}": "a  b",
        text.WHITE_SPACE: "",
        None: None,
        "\x1f": "\x1f",
    }
    check(spark, text.strip("value"), expected)
    check(
        spark,
        text.has_text("value"),
        {value: bool(stripped) for value, stripped in expected.items()},
    )


def test_tokenizers(spark):
    check(
        spark,
        text.words("value"),
        {"Crème_2 x, 谢谢🙂ok": ["crème_2", "x", "谢谢", "ok"], "": [], None: None},
    )
    check(
        spark,
        text.letter_tokens("value"),
        {f"a AB3cd {'x' * 15} {'y' * 16}": ["ab", "cd", "x" * 15]},
    )
    check(
        spark,
        text.unaccented_tokens("value"),
        {"JALAPEÑO cafe\N{COMBINING ACUTE ACCENT}s à": ["jalapeno", "cafes"]},
    )
    check(spark, text.truncate_words("value", 2), {" a\xa0b\nc": "a b", "": ""})
    check(
        spark,
        text.contains_any("value", ["edit"]),
        {"CREDIT note": True, "debit": False, None: False},
    )


def test_strip_email_boilerplate_matches_signature_literally(spark):
    expected = {
        "See [img] https://x.test/a ok": "See ok",
        "a ANN O. NYMlead b Ann Ox Nym Ann O. Nym Lead": "a b Ann Ox Nym Lead",
        "a | b Acme (East) Inc., Dock 5\rstill that line\nc": "a b c",
    }
    check(spark, cleaning.strip_email_boilerplate("value", SIGNATURE), expected)


def test_strip_markup(spark):
    expected = {
        "Call 202-555-0100, <b>café</b>": "Call phone number caf",
        "Hi! need rice! thanks! bye": "Hi bye",
        "Today we need rice": "",
    }
    check(spark, cleaning.strip_markup("value"), expected)
    expected_descriptions = {"Today we need\n To: desk\nrice": "Today we need rice"}
    check(spark, cleaning.clean_description("value", SIGNATURE), expected_descriptions)


def test_unclosed_delimiters_are_cleaned_in_linear_time(spark):
    start_time = time.monotonic()
    (cleaned,) = evaluate_expression(
        spark,
        cleaning.clean_description("value", SIGNATURE),
        ["I wrote:\n" + "On <{[*P " * 100_000],
    )
    assert cleaned == "I wrote" + " On P" * 100_000
    assert time.monotonic() - start_time < 60


def test_summary_cleaning(spark):
    responses = [
        "Surely late",
        " NONE ",
        None,
        "a Summary: b Ticket: c Summary: d",
        "Ticket: x",
    ]
    assert evaluate_expression(spark, cleaning.clean_summary("value"), responses) == [
        "None",
        "None",
        "None",
        "b",
        "",
    ]
    assert evaluate_expression(
        spark, cleaning.classify_summary("value"), responses
    ) == ["chatty", "none", "none", "ok", "emptied"]


def test_timestamp_parsing_and_calendar_columns(spark):
    expected = {
        "3/7/2024 9:05": datetime(2024, 3, 7, 9, 5),
        "2/30/2024 9:05": None,
        "0000-01-01 00:00:00": None,
    }
    check(spark, dates.parse_time(col("value")), expected)
    from_epoch_millis = evaluate_expression(
        spark, dates.parse_time(col("value")), [1710037800999], "bigint"
    )
    assert from_epoch_millis == [datetime(2024, 3, 10, 2, 30)]

    columns = struct(
        *(
            column.alias(name)
            for name, column in dates.calendar_columns(col("value")).items()
        )
    )
    dated, undated = evaluate_expression(
        spark, columns, [datetime(2024, 3, 10, 2, 30, 5, 9), None], "timestamp_ntz"
    )
    assert list(dated.values()) == [
        2024,
        3,
        10,
        2,
        "02:30:05",
        "Sunday",
        date(2024, 3, 1),
    ]
    assert set(undated.values()) == {None}


def test_cosine_is_zero_for_zero_or_null_vectors(spark):
    similarity = vectors.cosine("value", lit([3.0, 4.0]))
    assert evaluate_expression(
        spark, similarity, [[-6.0, -8.0], [1.0, 0.0], [0.0, 0.0], None], "array<float>"
    ) == [-1, 0.6, 0, 0]


@FEW_EXAMPLES
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "b", "é", "z", "\U0001d400"])),
        min_size=30,
        max_size=30,
    )
)
def test_bag_of_words_matches_counter(spark, documents):
    bags = evaluate_expression(
        spark, arrays.bag_of_words("value"), documents, "array<string>"
    )
    assert [list(zip(bag["terms"], bag["counts"])) for bag in bags] == [
        sorted(Counter(d).items()) for d in documents
    ]


@FEW_EXAMPLES
@given(st.lists(st.lists(st.sampled_from(["a", "b", "c_d"])), min_size=30, max_size=30))
def test_marked_bigrams_merge_greedily_left_to_right(spark, documents):
    phrases = ["a a", "a b", "b c_d"]

    def merge_greedily(tokens):
        if " ".join(tokens[:2]) in phrases:
            return ["_".join(tokens[:2]), *merge_greedily(tokens[2:])]
        return tokens and [tokens[0], *merge_greedily(tokens[1:])]

    phrase_mask = transform(
        arrays.bigrams("value"), lambda bigram: bigram.isin(phrases)
    )
    merged = evaluate_expression(
        spark,
        arrays.merge_marked_bigrams("value", phrase_mask),
        documents,
        "array<string>",
    )
    assert merged == [merge_greedily(tokens) for tokens in documents]


@pytest.mark.parametrize(
    "read, reply, expected",
    [
        (replies.read_subtopic_reply, '{"id":1,"subtopics":["a b"]}', ("ok", ["a b"])),
        (
            replies.read_subtopic_reply,
            '{"id":1,"subtopics":["a b"]} done',
            ("bad_json", None),
        ),
        (replies.read_subtopic_reply, '{"id":1,"subtopics":[7]}', ("bad_shape", None)),
        (
            replies.read_field_reply,
            'ok {"fields":{"A":"user" "B":"system"}}',
            ("ok", [("A", "user"), ("B", "system")]),
        ),
        (replies.read_field_reply, '{"fields":{"A":"User"}}', ("bad_shape", None)),
        (replies.read_field_reply, '{"x":1}', ("ok", [])),
        (
            replies.read_chat_reply,
            '{"response":"use {id}","solved":true}',
            ("bad_json", None),
        ),
        (
            replies.read_chat_reply,
            '{"response":"bye","solved":"true"}',
            ("open", "bye"),
        ),
    ],
)
def test_reply_parsing(read, reply, expected):
    assert read(reply) == expected


def test_pathological_json_fails_only_its_own_row(spark):
    lone_surrogate = '{"id": 1, "subtopics": ["\\ud83d"]}'
    huge_number = '{"id": ' + "9" * 5000 + ', "subtopics": ["a"]}'
    parsed = evaluate_expression(
        spark,
        replies.parse_subtopic_reply("value"),
        ["[" * 100_000, lone_surrogate, huge_number],
    )
    assert [reply["subtopics"] for reply in parsed] == [
        None,
        ["\N{REPLACEMENT CHARACTER}"],
        ["a"],
    ]


def test_reply_prompt_column_matches_text_version(spark):
    prompt = prompts.reply_prompt(lit(["Site Code", "Date"]), "value")
    expected = prompts.reply_prompt_text(["Site Code", "Date"], "User: $5 {x}")
    assert evaluate_expression(spark, prompt, ["User: $5 {x}"]) == [expected]


def test_digamma_and_trigamma_are_derivatives_of_log_gamma():
    x = np.array([0.05, 0.5, 1.0, 7.0, 300.0])
    step = 1e-6
    first_derivative = [
        (math.lgamma(value + step) - math.lgamma(value - step)) / (2 * step)
        for value in x
    ]
    assert dirichlet.digamma(x) == pytest.approx(first_derivative, rel=1e-6)
    second_derivative = (dirichlet.digamma(x + step) - dirichlet.digamma(x - step)) / (
        2 * step
    )
    assert dirichlet.trigamma(x) == pytest.approx(second_derivative, rel=1e-5)


def test_newton_updates_recover_prior_from_dirichlet_expectation():
    true_prior = np.array([[0.1, 0.5, 2.0]])
    prior = np.full((1, 3), 1 / 3)
    for _ in range(20):
        prior = dirichlet.update_priors(
            prior, dirichlet.dirichlet_expectation(true_prior)
        )
    assert prior == pytest.approx(true_prior)


def test_chat_reply_column_matches_strict_parser(spark):
    # Synthetic model responses, deliberately malformed.
    keys = [
        '"solved"',
        '"response"',
        '"Solved"',
        '"other"',
        "'solved'",
        "solved",
        '"\\u0073olved"',
    ]
    values = [
        *r'true false "true" null 1 01 1e999 NaN [true] "\q" "é\n" "" {'.split(),
        '"a\nb"',
    ]
    rng = random.Random(0)
    suffixes = ["}", "} }", "}", ",}", ""]
    pairs = [
        f"{key}: {value}"
        for key in keys[:2] * 4 + keys
        for value in values[:3] * 3 + values
    ]
    texts = [
        "Sure: {" + ", ".join(rng.choices(pairs, k=n % 4)) + rng.choice(suffixes)
        for n in range(3000)
    ]
    parsed = evaluate_expression(
        spark, replies.parse_chat_reply("value"), [None, *texts]
    )
    assert [tuple(reply.values()) for reply in parsed] == [
        replies.read_chat_reply(text) for text in [None, *texts]
    ]


def test_inference_runs_until_each_document_converges():
    rng = np.random.default_rng(0)
    lengths = np.array([30, 0, 5, 12])
    affinities = rng.uniform(0.5, 1, (lengths.sum(), 8))
    priors = np.full((4, 8), 0.1)
    posteriors, responsibilities = dirichlet.infer_topic_distributions(
        lengths, affinities, priors
    )
    updated = priors + [
        doc.sum(axis=0) for doc in np.split(responsibilities, np.cumsum(lengths)[:-1])
    ]
    assert np.abs(updated - posteriors).mean(axis=1).max() <= dirichlet.TOLERANCE
    assert dirichlet.infer_topic_distributions(
        lengths[:1], affinities[:30], priors[:1]
    )[0] == pytest.approx(posteriors[:1])


def test_batched_inference_matches_per_document_and_computes_responsibilities_once(
    monkeypatch,
):
    rng = np.random.default_rng(6)
    lengths = np.array([3, 0, 70, 8, 9, 1, 16, 5])
    affinities = rng.random((lengths.sum(), 4)) ** 4
    priors = rng.uniform(0.05, 1, (len(lengths), 4))
    calls, word_shares = [], dirichlet._word_shares
    monkeypatch.setattr(
        dirichlet, "_word_shares", lambda *args: calls.append(1) or word_shares(*args)
    )
    posteriors, _ = dirichlet.infer_topic_distributions(lengths, affinities, priors)
    for doc_affinities, prior, posterior in zip(
        np.split(affinities, lengths.cumsum()), priors, posteriors
    ):
        prev_gamma = np.inf
        gamma = prior + len(doc_affinities) / 4
        while np.abs(gamma - prev_gamma).mean() > dirichlet.TOLERANCE:
            phi = doc_affinities * np.exp(dirichlet.digamma(gamma))
            prev_gamma = gamma
            gamma = prior + (phi / phi.sum(axis=1, keepdims=True)).sum(axis=0)
        assert posterior == pytest.approx(gamma, rel=1e-9)
    assert len(calls) == 1
