"""Check that streaming triage is independent of input file layout and evicts expired state. All chats are synthetic."""

import os
import shutil
import time
from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    axis_vector,
    records,
    write_tables,
)
from tests.test_streams import deliver
from ticketloom.models.baselines import replay_recorded
from ticketloom.plans import chat, streams, streams_sql
from ticketloom.sources.tables import read_table, stream_table
from ticketloom.streaming.ordered import OrderedStream
from ticketloom.streaming.triage import StreamingTriage


@pytest.fixture
def desk(tmp_path):
    """Create a data directory with one topic and no chat requests."""
    write_tables(
        tmp_path / "data",
        topic_tickets=[{"ticket_id": 1, "topic": 4, "embedding": axis_vector(0)}],
    )
    (tmp_path / "data" / "chat_requests.parquet").unlink()
    return tmp_path / "data"


def request(
    request_id: int,
    conv_id: int,
    turn: int,
    minutes: int = 0,
    message: str | None = "Hi",
) -> dict:
    sent_at = datetime(2024, 5, 1) + timedelta(minutes=minutes)
    ids = {"request_id": request_id, "conv_id": conv_id, "turn": turn}
    return {
        **ids,
        "sent_at": sent_at,
        "message": message,
        "embedding": axis_vector(0),
        "reply": "{}",
    }


def test_out_of_order_files_match_single_file_result_after_restart(
    spark, awkward_dir, tmp_path, monkeypatch
):
    data = tmp_path / "data"
    output = tmp_path / "output"
    rng = np.random.default_rng(3)
    shutil.copytree(
        awkward_dir, data, ignore=shutil.ignore_patterns("chat_requests.parquet")
    )
    rows = pq.read_table(f"{awkward_dir}/chat_requests.parquet")
    for file_index, indices in enumerate(
        np.array_split(rng.permutation(2 * len(rows)) % len(rows), 300)
    ):
        deliver(data, "chat_requests", rows.take(indices))
        os.utime(
            data / "chat_requests.parquet" / f"{file_index}.parquet",
            (time.time() - rng.integers(10**7),) * 2,
        )
    write_copy = OrderedStream._write_copy

    def fail_during_second_batch(stream, df, path, batch_id):
        write_copy(
            stream,
            df.filter("request_id % 2 = 1") if batch_id == 1 else df,
            path,
            batch_id,
        )
        if batch_id == 1:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(OrderedStream, "_write_copy", fail_during_second_batch)
        streams.triage_stream(spark, str(data), str(output), requests_per_batch=90)
    assert_matches_sql(
        streams.triage_stream(spark, str(data), str(output)),
        streams_sql.TRIAGED_ARRIVALS,
        awkward_dir,
    )


def test_long_conversation_is_processed_in_order_in_bounded_batches(
    spark, desk, tmp_path
):
    for offset in range(5):
        turns = [request(n, 1, n, message="x" * 4000) for n in range(offset, 6_000, 5)]
        deliver(desk, "chat_requests", make_arrow_table("chat_requests", turns[::-1]))
    rows = records(
        streams.triage_stream(
            spark, str(desk), f"{tmp_path}/out", requests_per_batch=2_000
        ),
        "turn",
    )
    assert [(row["outcome"], row["reused"]) for row in rows] == [
        ("open", n > 0) for n in range(6_000)
    ]
    batches = records(
        spark.read.parquet(f"{tmp_path}/out/results/*/*").groupBy("batch_id").count()
    )
    assert len(batches) == 3 and max(batch["count"] for batch in batches) < 2_500
    assert not list(tmp_path.glob("out/*/*/*/rows"))


def test_ordered_source_is_consumed_directly_and_blank_requests_are_rejected_once(
    spark, desk, tmp_path
):
    turns = [request(n, 1, n, message=text) for n, text in enumerate([None, " ", "Hi"])]
    for _ in range(2):
        deliver(desk, "chat_requests", make_arrow_table("chat_requests", turns))
    router = chat.read_router(spark, str(desk))
    rules = read_table(spark, str(desk), "priority_rules")
    triage = StreamingTriage(
        router, replay_recorded, rules, f"{tmp_path}/out", [chat.logged_reply()]
    )
    results = triage.follow(
        stream_table(spark, str(desk), "chat_requests", files_per_batch=1)
    )
    rejected = spark.read.parquet(f"{tmp_path}/out/rejected/*/*")
    assert [row["request_id"] for row in records(results)] == [2] and len(
        list(tmp_path.glob("out/results/*"))
    ) == 2
    assert [row["request_id"] for row in records(rejected, "request_id")] == [0, 1]


def test_evicts_idle_routes_and_expired_request_ids_from_state(spark, desk, tmp_path):
    def process_arrivals(*arrivals):
        deliver(
            desk,
            "chat_requests",
            make_arrow_table(
                "chat_requests", [request(*fields) for fields in arrivals]
            ),
        )
        results = streams.triage_expiring_stream(
            spark, str(desk), f"{tmp_path}/out", lateness_hours=1
        )
        return {row["request_id"]: row["reused"] for row in records(results)}

    def read_state_keys(operator_id: int, key: str) -> set:
        state_df = (
            spark.read.format("statestore")
            .option("operatorId", operator_id)
            .load(f"{tmp_path}/out/progress")
        )
        return {row[0] for row in state_df.select(f"key.{key}").collect()}

    first = process_arrivals(
        (1, 1, 1, 0), (2, 1, 2, 30), (3, 1, 1, 61), (4, 2, 1, 190), (5, 3, 1, 120)
    )
    assert first == {1: False, 2: True, 3: False, 4: False, 5: False}
    assert (read_state_keys(0, "conv_id"), read_state_keys(1, "request_id")) == (
        {2, 3},
        {4},
    )

    second = process_arrivals(
        (4, 2, 1, 190), (6, 3, 2, 140), (7, 1, 2, 200), (8, 4, 1, 129)
    )
    assert second == first | {6: True, 7: False}
    assert [
        row["request_id"]
        for row in records(spark.read.parquet(f"{tmp_path}/out/overdue/*/*"))
    ] == [8]


def test_conversations_completed_within_one_batch_are_not_stored_in_state(
    spark, desk, tmp_path
):
    short = [
        request(2 * n + turn, n, turn, 10 * n + turn)
        for n in range(1, 1_501)
        for turn in (1, 2)
    ]
    spanning = [request(0, 0, 1, 14_990), request(4_000, 0, 2, 14_995)]
    deliver(
        desk,
        "chat_requests",
        make_arrow_table(
            "chat_requests", short + short[:9] + [request(5_000, -1, 1, 40_000)]
        ),
    )
    deliver(desk, "chat_requests", make_arrow_table("chat_requests", spanning))
    options = {"lateness_hours": 300, "requests_per_batch": 2_000}
    rows = records(
        streams.triage_expiring_stream(spark, str(desk), f"{tmp_path}/out", **options)
    )
    assert len(rows) == 3_003 and all(
        row["outcome"] == "open" and row["reused"] == (row["turn"] == 2) for row in rows
    )

    state_df = (
        spark.read.format("statestore")
        .options(operatorId=0, batchId=0)
        .load(f"{tmp_path}/out/progress")
    )
    stored_conv_ids = {row[0] for row in state_df.select("key.conv_id").collect()}
    assert 0 in stored_conv_ids and len(stored_conv_ids) <= 2
