"""Check that escalated requests are routed after the taxonomy is extended from them. All chats are synthetic."""

import pytest

from tests.support import (
    axis_vector,
    read_logged_calls,
    with_call_logging,
    records,
    read_table_records,
    write_tables,
)
from ticketloom.models import baselines
from ticketloom.operators.topic_table import TopicTable, load_topics
from ticketloom.plans import chat
from ticketloom.plans.retraining import ExtensionModels, extend_taxonomy


def tilted_vector(axis: int) -> list[float]:
    return [
        base + offset
        for base, offset in zip(axis_vector(1), axis_vector(axis, length=0.5))
    ]


@pytest.fixture
def desk(tmp_path):
    """Write one known topic, sixty borrowing requests, one outlier, and stale entries under the next topic ID."""
    messages = [("Lend the van", tilted_vector(2))] * 35 + [
        ("Lend the cart", tilted_vector(3))
    ] * 25
    messages += [("Zebra", axis_vector(9)), ("Cancel", axis_vector(0))]
    requests = [
        {"request_id": n, "conv_id": n, "message": m, "embedding": e}
        for n, (m, e) in enumerate(messages)
    ]
    entries = [(1, 4, "Call off", axis_vector(0)), (2, 5, "van", axis_vector(1))]
    return write_tables(
        tmp_path / "data",
        chat_requests=requests * 2,
        topic_tickets=[{"ticket_id": 1, "topic": 4, "embedding": axis_vector(0)}],
        lexicon=[{"token": "the", "is_stop": True}],
        subtopic_catalog=[
            {
                "entry_no": n,
                "topic": topic,
                "subtopics": [{"phrase": phrase, "embedding": embedding}],
            }
            for n, topic, phrase, embedding in entries
        ],
        field_schemas=[
            {"entry_no": n, "topic": topic, "subtopic": phrase}
            for n, topic, phrase, _ in entries
        ],
    )


def test_escalated_requests_are_routed_after_taxonomy_extension(spark, desk, tmp_path):
    assert (
        records(chat.route_messages(spark, desk), "request_id")[0]["outcome"]
        == "unknown_topic"
    )
    models = ExtensionModels(
        subtopic_namer=with_call_logging(tmp_path / "calls", baselines.leading_keywords)
    )
    rows = records(
        extend_taxonomy(spark, desk, f"{tmp_path}/out", models=models), "request_id"
    )

    assert [
        (row["new_topic"], row["topic"], row["subtopic"], row["user_fields"])
        for row in rows
    ] == [
        *[(5, 5, "van", ["van details"])] * 35,
        *[(5, 5, "cart", ["cart details"])] * 25,
        (-1, 4, None, None),
        (None, 4, "Call off", []),
    ]
    (call,) = read_logged_calls(tmp_path / "calls")
    assert "lend, van, cart" in call["prompt"] and "- Lend the van" in call["prompt"]
    schemas = sorted(
        (row["entry_no"], row["subtopic"])
        for row in read_table_records(tmp_path / "out", "field_schemas")
    )
    assert schemas == [(1, "Call off"), (3, "cart"), (4, "van")]
    assert [
        row["message"] for row in read_table_records(tmp_path / "out", "remaining_pool")
    ] == ["Zebra"]


def test_model_exceeding_size_limit_falls_back_to_topic_table(spark, desk, tmp_path):
    rows = records(
        extend_taxonomy(spark, desk, f"{tmp_path}/out", max_numbers=64), "request_id"
    )
    routes = [(row["new_topic"], row["topic"], row["subtopic"]) for row in rows]
    assert routes == [
        *[(5, 5, "van")] * 35,
        *[(5, 5, "cart")] * 25,
        (-1, 4, None),
        (None, 4, "Call off"),
    ]
    assert isinstance(load_topics(spark, f"{tmp_path}/out/topic_model"), TopicTable)


def test_custom_encoder_embeds_new_phrases(spark, desk):
    vector = axis_vector(1)
    rows = records(
        extend_taxonomy(
            spark,
            desk,
            models=ExtensionModels(encoder=lambda texts: [vector] * len(texts)),
        )
    )
    assert {row["subtopic"] for row in rows if row["new_topic"] == 5} == {"lend"}


def test_undersized_outlier_pool_leaves_routes_unchanged(spark, tmp_path):
    requests = [
        {"request_id": 1, "conv_id": 1, "message": "Zebra", "embedding": axis_vector(9)}
    ]
    data_dir = write_tables(tmp_path, chat_requests=requests)
    assert extend_taxonomy(spark, data_dir).collect() == [
        (1, -1, None, 0.0, "unknown_topic", None, None)
    ]
