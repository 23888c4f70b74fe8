"""Tests for language model prompts, call counts, and failure handling. All tickets are synthetic."""

import json
from collections import Counter

import pytest

from tests.support import (
    read_json_arrays,
    read_logged_calls,
    with_call_logging,
    records,
    make_table_df,
    read_table_records,
    write_tables,
)
from ticketloom.models import baselines
from ticketloom.models.interfaces import Call, SamplingSettings
from ticketloom.operators.generation import RetryPolicy, call_with_retries
from ticketloom.plans import subtopics, summaries

DUPLICATE_TICKETS = [
    {"ticket_id": n, "description": text}
    for n, text in enumerate(["Add rice. Thanks", " Add rice. Thanks\n", "Boom"] * 20)
]


def test_retries_sleep_between_attempts_and_stop_at_first_valid_response(monkeypatch):
    delays = []
    monkeypatch.setattr("time.sleep", delays.append)

    recordings = [
        [None, "good", "bad"],
        ["bad", None, "bad", "good"],
        ["bad"],
        [7],
        ["good"],
    ]
    calls = [
        Call("prompt", SamplingSettings(1), {"recorded": recorded})
        for recorded in recordings
    ]
    outcomes = call_with_retries(
        baselines.replay_recorded,
        calls,
        RetryPolicy(3, 1.5),
        lambda response, _: response == "good",
    )
    assert [outcome[:3] for outcome in outcomes] == [
        ("good", 2, None),
        (None, 3, "invalid"),
        (None, 3, "call_failed"),
        (None, 3, "call_failed"),
        ("good", 1, None),
    ]
    assert delays == [1.5, 1.5]


def test_summarisation_deduplicates_descriptions_and_returns_null_on_failure(
    spark, tmp_path
):
    def model(call):
        return baselines.first_sentence(call) if "Boom" not in call.prompt else 1 / 0

    input_dir = write_tables(tmp_path / "data", tickets=DUPLICATE_TICKETS)
    result_df = summaries.summarize_tickets(
        spark, input_dir, model=with_call_logging(tmp_path / "calls", model)
    )
    assert Counter(row["summary"] for row in records(result_df)) == {
        "Add rice.": 40,
        None: 20,
    }

    calls = read_logged_calls(tmp_path / "calls")
    prompt_suffixes = sorted(call["prompt"].rsplit("Ticket: ", 1)[1] for call in calls)
    assert prompt_suffixes == ["Add rice. Thanks\nSummary:", "Boom\nSummary:"]
    assert calls[0]["prompt"].count("Ticket: ") == 7
    assert (
        calls[0]["settings"]["max_tokens"],
        calls[0]["settings"]["temperature"],
    ) == (80, 0.2)


def test_saved_responses_are_reused_without_model_calls(spark, awkward_dir, tmp_path):
    model = with_call_logging(tmp_path / "calls", baselines.replay_recorded)
    first_df, second_df = (
        subtopics.generate_with_retries(spark, awkward_dir, str(tmp_path), model)
        for _ in range(2)
    )
    assert records(first_df, "prompt_id", "task") == records(
        second_df, "prompt_id", "task"
    )
    assert sum(row["attempts"] for row in records(second_df)) == len(
        read_logged_calls(tmp_path / "calls")
    )


def test_subtopic_generation_does_not_retry_on_exception(spark, awkward_dir, tmp_path):
    rows = records(
        subtopics.generate_subtopics(
            spark, awkward_dir, model=with_call_logging(tmp_path, lambda call: 1 / 0)
        )
    )
    assert {(len(row["subtopics"]), row["attempts"]) for row in rows} == {(0, 1)}
    assert len(read_logged_calls(tmp_path)) == len(rows)


def test_summaries_are_matched_to_the_generated_catalog(spark, awkward_dir, tmp_path):
    catalog = records(subtopics.generate_subtopics(spark, awkward_dir, str(tmp_path)))
    subtopics_by_topic = {row["topic"]: row["subtopics"] for row in catalog}
    encode = baselines.hashing_encoder()
    matched = records(
        subtopics.match_generated_subtopics(
            spark, awkward_dir, catalog_dir=str(tmp_path)
        ),
        "ticket_id",
    )
    tickets = sorted(
        read_table_records(awkward_dir, "topic_tickets"),
        key=lambda ticket: ticket["ticket_id"],
    )
    for ticket, row in zip(tickets, matched, strict=True):
        candidates = subtopics_by_topic.get(ticket["topic"])
        expected = ("None", None)
        if candidates and (ticket["summary"] or "").strip():
            cosines = encode(candidates) @ encode([ticket["summary"]])[0]
            expected = candidates[
                (cosines >= cosines.max() - 1e-6).argmax()
            ], pytest.approx(cosines.max(), abs=1e-6)
        assert (row["matched_subtopic"], row["similarity"]) == expected


def test_subtopic_generation_uses_custom_model_and_saves_results(
    spark, awkward_dir, tmp_path
):
    def model(call):
        return json.dumps(
            {
                "id": 999,
                "subtopics": [f"About {call.context['topic']}"] * (call.attempt - 1),
            }
        )

    logged_model = with_call_logging(tmp_path / "calls", model)
    rows = records(
        subtopics.generate_subtopics(
            spark, awkward_dir, str(tmp_path), logged_model, RetryPolicy(3, 0)
        ),
        "topic",
    )

    assert {row["attempts"] for row in rows} == {2}
    saved = read_json_arrays(tmp_path / "subtopics.json")
    assert saved == [
        {"id": row["topic"], "subtopics": [f"About {row['topic']}"]} for row in rows
    ]
    calls = read_logged_calls(tmp_path / "calls")
    assert len(calls) == 2 * len(rows)
    for call in calls:
        assert (
            f"Keywords: {call['context']['keywords']}\nTickets:{call['context']['digest']}"
            in call["prompt"]
        )
        assert (call["settings"]["max_tokens"], call["settings"]["temperature"]) == (
            256,
            0.4,
        )


def test_schema_induction_uses_custom_model_and_saves_fields_in_order(
    spark, awkward_dir, tmp_path
):
    model = with_call_logging(
        tmp_path / "calls",
        lambda call: '{"fields": {"Z": "user" "M": "system" "A": "user"}}',
    )
    rows = records(
        subtopics.induce_field_schemas(spark, awkward_dir, str(tmp_path), model),
        "topic",
        "subtopic",
    )

    saved = read_json_arrays(tmp_path / "fields.json")
    group_keys = [(row["topic"], row["subtopic"]) for row in rows]
    assert [(entry["cluster"], entry["subtopic"]) for entry in saved] == group_keys
    assert all(list(entry["schema"]) == ["Z", "M", "A"] for entry in saved)
    calls = read_logged_calls(tmp_path / "calls")
    assert len(calls) == len(rows)
    for call in calls:
        assert call["context"]["examples"] in call["prompt"]
        assert (call["settings"]["max_tokens"], call["settings"]["temperature"]) == (
            512,
            0.4,
        )
