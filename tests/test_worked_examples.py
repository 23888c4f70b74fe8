"""Tests against hand-computed results for synthetic tickets and chats."""

from math import log

import pytest

from tests.support import assert_same_rows, axis_vector, frame, records, write_tables
from ticketloom.operators import topic_viewer
from ticketloom.plans import chat, classifiers, summaries


def assert_rows(df, *expected: tuple) -> None:
    assert_same_rows(
        records(df), [dict(zip(df.columns, row, strict=True)) for row in expected]
    )


def test_enrichment_losses(spark, tmp_path):
    rows = [
        ("Rice", None),
        (" Rice ", "late"),
        ("Rice", "late"),
        ("rice", "late"),
        ("Oats", "late"),
        (" ", "late"),
    ]
    tickets = [
        {"ticket_id": n, "description": d, "cause": c, "category": "Food"}
        for n, (d, c) in enumerate(rows)
    ]
    summary_pairs = [("Rice\n", "Wants rice."), ("Oats", "None")]
    summary_rows = [
        {"summary_id": n, "description": d, "summary": s}
        for n, (d, s) in enumerate(summary_pairs)
    ]
    assert_rows(
        summaries.enrichment_losses(
            spark, write_tables(tmp_path, tickets=tickets, summaries=summary_rows)
        ),
        ("Food", "no_metadata", 1),
        ("Food", "kept", 1),
        ("Food", "duplicate", 1),
        ("Food", "no_summary", 2),
        ("Food", "no_description", 1),
    )


def test_extract_fields(spark, tmp_path):
    turns = [("I am at site 12", 1), ("Cancel it", 0), ("Sorry, site 34, on Friday", 1)]
    requests = [
        {
            "request_id": n,
            "conv_id": 1,
            "turn": n,
            "message": text,
            "embedding": axis_vector(axis),
        }
        for n, (text, axis) in enumerate(turns, start=1)
    ]
    fields = [{"field_name": name, "supplied_by": "user"} for name in ("Day", "Site")]
    data_dir = write_tables(
        tmp_path,
        chat_requests=requests,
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
                "subtopic": "Call off",
                "required_fields": fields,
            }
        ],
    )
    assert_rows(
        chat.extract_fields(spark, data_dir, {"Site": r"\d+", "Day": r"\w+day"}),
        (1, 2, ["Site=12"], ["Day"], False),
        (1, 3, ["Day=Friday", "Site=34"], [], True),
    )


def test_pairwise_divergences_for_thousands_of_topics(spark):
    # Each topic shares one of its two words with the next topic.
    word_counts = [
        (topic, str(topic + offset), 1) for topic in range(2_100) for offset in (0, 1)
    ]
    pairs_df = topic_viewer.divergences(
        frame(spark, word_counts, "topic bigint, word string, occurrences int"),
        700,
        800,
    )
    stats_df = pairs_df.groupBy(pairs_df.topic_b - pairs_df.topic_a == 1).agg(
        {"*": "count", "divergence": "avg"}
    )
    actual = {
        row[0]: (row["count(1)"], row["avg(divergence)"]) for row in stats_df.collect()
    }
    assert actual == {
        True: (2_099, pytest.approx(log(2) / 2)),
        False: (2_099 * 2_098 // 2, pytest.approx(log(2))),
    }


def test_classification_report(spark, tmp_path):
    labelled_texts = [
        ("urgent", " High"),
        ("urgent", "Low"),
        ("urgent", "high"),
        ("hello", "Low"),
    ]
    data_dir = write_tables(
        tmp_path,
        topic_tickets=[
            {"ticket_id": n, "description": text}
            for n, (text, _) in enumerate(labelled_texts)
        ],
        priority_rules=[
            {"rule_id": 1, "profile": "batch", "keyword": "urgent", "points": 3}
        ],
        model_replies=[
            {
                "prompt_id": n,
                "attempt": 1,
                "task": "priority",
                "ticket_id": n,
                "reply": reply,
            }
            for n, (_, reply) in enumerate(labelled_texts)
        ],
    )
    assert_rows(
        classifiers.classification_report(spark, data_dir),
        ("High", 1.0, 1 / 3, 1 / 2, 3),
        ("Low", 1 / 2, 1.0, 2 / 3, 1),
        ("Medium", 0.0, 0.0, 0.0, 0),
        ("macro avg", 1 / 2, 4 / 9, 7 / 18, 4),
        ("weighted avg", 7 / 8, 1 / 2, 13 / 24, 4),
        ("accuracy", 1 / 2, 1 / 2, 1 / 2, 4),
    )
