"""Tests for routing with table-backed centroids, router cross-validation and confidence calibration."""

import shutil
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    axis_vector,
    frame,
    records,
    write_tables,
)
from tests.test_streams import deliver
from ticketloom.functions.vectors import normalize_rows
from ticketloom.operators.calibration import Calibration, calibrate
from ticketloom.operators.routing import route_leave_one_out
from ticketloom.operators.topic_table import (
    TopicTable,
    extend_topics,
    fit_topic_centroids,
)
from ticketloom.plans import chat, chat_sql, streams, streams_sql
from ticketloom.sources.tables import read_table


def test_topic_table_assignments_match_broadcast_centroids(spark):
    rng = np.random.default_rng(0)
    rows = [(n % 300, rng.normal(size=6).tolist()) for n in range(700)]
    rows += [(topic, axis_vector(0, 6)) for topic in (400, 401, 401, 2**40)] + [
        (402, [0.0] * 6),
        (402, axis_vector(1, 6)),
    ]
    rows += [(-1, axis_vector(2, 6)), (None, axis_vector(3, 6)), (5, None)]
    tickets = frame(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "n int, topic bigint, embedding array<float>",
    )
    model = fit_topic_centroids(tickets)
    table = replace(fit_topic_centroids(tickets, max_numbers=10), tile_points=16)

    assert isinstance(table, TopicTable) and not isinstance(model, TopicTable)
    assert_same_rows(records(table.assign(tickets)), records(model.assign(tickets)))
    labelled = tickets.dropna()
    assert_same_rows(
        records(table.assign_left_out(labelled)),
        records(model.assign_left_out(labelled)),
    )


def test_jobs_match_sql_with_small_size_limit_or_saved_topic_table(
    spark, awkward_dir, tmp_path
):
    assert_matches_sql(
        chat.assign_topics(spark, awkward_dir, max_numbers=1),
        chat_sql.ASSIGNED_TOPICS,
        awkward_dir,
    )
    data = str(shutil.copytree(awkward_dir, tmp_path / "data"))
    chat.read_topics(spark, data, max_numbers=1).save(spark, f"{data}/topic_model")
    triaged = streams.triage_stream(
        spark, data, f"{tmp_path}/out", requests_per_batch=120
    )
    assert_matches_sql(triaged, streams_sql.TRIAGED_ARRIVALS, awkward_dir)
    assert len(list(tmp_path.glob("out/results/*"))) > 1


def test_outlier_stream_resumes_after_switch_to_topic_table(
    spark, awkward_dir, tmp_path
):
    data = shutil.copytree(
        awkward_dir,
        tmp_path / "data",
        ignore=shutil.ignore_patterns("chat_requests.parquet"),
    )
    requests = pq.read_table(f"{awkward_dir}/chat_requests.parquet")
    deliver(data, "chat_requests", requests[:50])
    streams.stream_outlier_pool(spark, str(data), f"{tmp_path}/out")

    chat.read_topics(spark, str(data), max_numbers=1).save(spark, f"{data}/topic_model")
    for overlapping in (requests[:100], requests[80:]):
        deliver(data, "chat_requests", overlapping)
    pool = streams.stream_outlier_pool(
        spark, str(data), f"{tmp_path}/out", files_per_batch=1
    )
    assert_matches_sql(pool, streams_sql.OUTLIER_POOL, awkward_dir)


def test_extending_topic_table_matches_extending_in_memory_model(spark):
    tickets = frame(
        spark,
        [(topic, axis_vector(topic, 3)) for topic in range(3)],
        "topic bigint, embedding array<float>",
    )
    models = [
        fit_topic_centroids(tickets.filter("topic < 2"), limit) for limit in (6, 1)
    ]
    for predicate, expected_topics in (("topic = 2", [0, 1, 2]), ("false", [0, 1])):
        new_topics = fit_topic_centroids(tickets.filter(predicate))
        in_memory, table = (
            records(extend_topics(spark, old, new_topics).to_frame(spark), "topic")
            for old in models
        )
        assert in_memory == table and [row["topic"] for row in table] == expected_topics


def test_leave_one_out_matches_refitting_per_ticket(spark, awkward_dir):
    tickets = records(
        read_table(spark, awkward_dir, "topic_tickets").dropna(
            subset=["topic", "embedding"]
        )
    )
    vectors, labels = (
        np.array([row[name] for row in tickets]) for name in ("embedding", "topic")
    )
    outcomes = []
    for index, (vector, label) in enumerate(zip(normalize_rows(vectors), labels)):
        train_labels = np.where(np.arange(len(labels)) == index, -1, labels)
        known = np.unique(train_labels[train_labels >= 0])
        cosines = (
            normalize_rows(
                np.array(
                    [vectors[train_labels == topic].mean(axis=0) for topic in known]
                )
            )
            @ vector
        )
        outcomes.append(
            (cosines.max(), label >= 0, known[cosines.round(12).argmax()] == label)
        )

    for row in records(chat.evaluate_topic_router(spark, awkward_dir)):
        routed = [
            (known, correct)
            for score, known, correct in outcomes
            if score >= row["threshold_pct"] / 100
        ]
        counts = [
            routed.count(outcome)
            for outcome in ((True, True), (True, False), (False, False))
        ]
        assert [
            row["routed_right"],
            row["routed_wrong"],
            row["outliers_routed"],
        ] == counts


def test_calibration_pools_adjacent_violators_and_derives_min_confidence(
    spark, tmp_path
):
    bins = {
        -0.2: (0, 1),
        0.1: (1, 2),
        0.2: (0, 8),
        0.5: (3, 4),
        0.5004: (1, 1),
        0.9: (2, 5),
    }
    rows = [
        (int(n < correct), 1, confidence)
        for confidence, (correct, total) in bins.items()
        for n in range(total)
    ]
    calibrate(
        frame(spark, rows, "topic bigint, predicted bigint, confidence double")
    ).save(spark, f"{tmp_path}/curve")
    calibration = Calibration.load(spark, f"{tmp_path}/curve")
    assert calibration == Calibration(
        [-200, 100, 200, 500, 900], [0, 0.1, 0.1, 0.6, 0.6]
    )
    assert (
        calibration.min_confidence
        == spark.read.parquet(f"{tmp_path}/curve").first()["min_confidence"]
        == 0.1
    )

    scored = calibration.apply(
        frame(spark, [(-1.0,), (0.0994,), (0.0996,), (1.0,)], "confidence double")
    )
    expected = [
        (0, True, True),
        (0, True, True),
        (0.1, False, True),
        (0.6, False, False),
    ]
    assert [
        tuple(row.values())[1:] for row in records(scored, "confidence")
    ] == expected


def test_calibration_improves_brier_score_on_held_out_tickets(spark, medium_dir):
    tickets = read_table(spark, medium_dir, "topic_tickets")
    topics = fit_topic_centroids(tickets)
    train, test = (
        route_leave_one_out(
            tickets.filter(f"pmod(hash(ticket_id), 2) = {fold}"), topics
        )
        for fold in (0, 1)
    )
    rows = records(calibrate(train).apply(test))

    def brier_score(column: str) -> float:
        return np.mean(
            [(row[column] - (row["predicted"] == row["topic"])) ** 2 for row in rows]
        )

    assert brier_score("probability") < 0.8 * brier_score("confidence")


def test_router_uses_saved_calibration_for_escalation(spark, awkward_dir, tmp_path):
    data = str(shutil.copytree(awkward_dir, tmp_path / "data"))
    scored = records(
        chat.calibrate_topic_router(spark, data, data, escalate_below=0.5), "request_id"
    )
    routed = records(chat.route_messages(spark, data), "request_id")
    assert [row["outcome"] == "unknown_topic" for row in routed] == [
        row["escalated"] for row in scored
    ]
    assert any(row["escalated"] and row["confidence"] > 0.1 for row in scored)


def test_escalates_all_requests_without_labelled_tickets(spark, tmp_path):
    # Synthetic request.
    folder = write_tables(
        tmp_path,
        chat_requests=[
            {"request_id": 1, "message": "Hello", "embedding": axis_vector(0)}
        ],
    )
    (row,) = chat.calibrate_topic_router(spark, folder).collect()
    assert row == (1, None, 0, 0, True, True, None)
