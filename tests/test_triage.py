"""Tests that triage session rules hold for any reply model and conversation length. All chats are synthetic."""

import json
import random

import pytest

from tests.support import (
    axis_vector,
    frame,
    read_logged_calls,
    with_call_logging,
    records,
    write_tables,
)
from ticketloom.models import baselines
from ticketloom.operators.topic_model import fit_centroids
from ticketloom.plans import chat, streams


@pytest.fixture
def small_desk(tmp_path):
    """Write a dataset with one topic, one subtopic and a chat that is escalated, routed, solved and escalated again."""
    turns = [
        ("Hello", 1, False),
        ("Cancel Friday", 0, False),
        ("ST-1234, urgent", 1, True),
        ("Bye", 1, False),
    ]
    requests = [
        {
            "request_id": n,
            "conv_id": 1,
            "turn": 4092 + n,
            "message": text,
            "embedding": axis_vector(axis),
            "reply": json.dumps({"solved": is_solved}),
        }
        for n, (text, axis, is_solved) in enumerate(turns, start=1)
    ]
    fields = [
        {"field_name": "Site Code", "supplied_by": "user"},
        {"field_name": "Stock", "supplied_by": "system"},
    ]
    return write_tables(
        tmp_path / "data",
        chat_requests=requests * 2,
        topic_tickets=[{"ticket_id": 1, "topic": 4, "embedding": axis_vector(0)}],
        subtopic_catalog=[
            {
                "entry_no": 1,
                "topic": 4,
                "subtopics": [{"phrase": "Call off", "embedding": axis_vector(0)}],
            }
        ],
        field_schemas=[
            {
                "entry_no": 1,
                "topic": 4,
                "subtopic": "CALL OFF",
                "required_fields": fields,
            }
        ],
        priority_rules=[
            {"rule_id": 1, "profile": "serving", "keyword": "urgent", "points": 3}
        ],
    )


def test_model_is_called_once_per_routed_turn_with_active_route(
    spark, small_desk, tmp_path
):
    result = chat.triage_conversations(
        spark,
        small_desk,
        with_call_logging(tmp_path / "calls", baselines.replay_recorded),
    )
    assert [
        (row["outcome"], row["subtopic"], row["reused"], row["priority"])
        for row in records(result, "turn")
    ] == [
        ("escalated", None, False, None),
        ("open", "Call off", False, "Low"),
        ("solved", "Call off", True, "High"),
        ("escalated", None, False, None),
    ]
    calls = read_logged_calls(tmp_path / "calls")
    assert sorted(call["context"]["transcript"] for call in calls) == [
        "User: Cancel Friday",
        "User: ST-1234, urgent",
    ]
    assert all(
        "[Site Code]" in call["prompt"]
        and call["context"]["transcript"] in call["prompt"]
        for call in calls
    )


def test_draft_replies_calls_model_once_with_generation_settings(
    spark, small_desk, tmp_path
):
    drafts_df = chat.draft_replies(
        spark,
        small_desk,
        with_call_logging(tmp_path / "calls", baselines.ask_field_by_field),
    )
    assert [row["response"] for row in records(drafts_df)] == [
        "Could you tell me the Site Code?"
    ]
    (call,) = read_logged_calls(tmp_path / "calls")
    assert (call["settings"]["max_tokens"], call["settings"]["temperature"]) == (
        150,
        0.3,
    )


def test_saved_topic_model_is_used_instead_of_training(spark, small_desk):
    model = fit_centroids(
        frame(spark, [(9, axis_vector(1))], "topic bigint, embedding array<float>")
    )
    model.save(spark, f"{small_desk}/topic_model")
    assert {row["topic"] for row in records(chat.assign_topics(spark, small_desk))} == {
        9
    }


def test_stream_skips_model_call_for_later_escalated_turn(spark, small_desk, tmp_path):
    model = with_call_logging(tmp_path / "calls", baselines.replay_recorded)
    result = streams.triage_stream(spark, small_desk, model=model)
    assert [row["outcome"] for row in records(result, "turn")] == [
        "escalated",
        "open",
        "solved",
        "escalated",
    ]
    assert len(read_logged_calls(tmp_path / "calls")) == 2


def test_model_errors_are_recorded_and_failed_drafts_are_retried(
    spark, small_desk, tmp_path
):
    def failing_model(call):
        raise ConnectionError("no route to the model")

    chat.triage_conversations(spark, small_desk, failing_model, str(tmp_path))
    errors = {
        (row["outcome"], row["error"])
        for row in records(spark.read.parquet(f"{tmp_path}/triaged_turns/*/*"))
    }
    assert errors == {
        ("escalated", None),
        ("no_json", "ConnectionError('no route to the model')"),
    }

    assert [
        row["response"]
        for row in records(
            chat.draft_replies(spark, small_desk, failing_model, str(tmp_path))
        )
    ] == [None]
    assert (
        "no route"
        in spark.read.parquet(f"{tmp_path}/drafts/*/*").first()["error_detail"]
    )
    (draft,) = records(chat.draft_replies(spark, small_desk, output_dir=str(tmp_path)))
    assert draft["response"] == "Could you tell me the Site Code?"


def test_triage_outcomes_for_single_case(spark, small_desk):
    (outcome,) = chat.triage_outcomes(spark, small_desk).collect()
    assert outcome == (4, "Call off", 1, 1, 1, 0, 2.0)
