"""Tests that streaming results match a single batch run, regardless of micro-batch boundaries and restarts."""

import os
import shutil
import time
from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    frame,
    records,
    session_settings,
)
from ticketloom.plans import streams, streams_sql
from ticketloom.plans.chat import read_topics, refit_on_outliers
from ticketloom.session import CLUSTER_DEFAULTS
from ticketloom.sources.tables import read_table, stream_table
from ticketloom.streaming.tickets import follow_priority_volume


def deliver(data_dir, table_name, arrow_table) -> None:
    """Add one Parquet file to a table's directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def test_idle_status_is_set_by_event_time_and_cleared_by_late_request(spark, tmp_path):
    def get_idle_ids_after_request(request_id, conv_id, minutes):
        # Synthetic request with no reply.
        sent_at = datetime(2024, 5, 1) + timedelta(minutes=minutes)
        request = {
            "request_id": request_id,
            "conv_id": conv_id,
            "turn": 1,
            "sent_at": sent_at,
        }
        deliver(tmp_path, "chat_requests", make_arrow_table("chat_requests", [request]))
        idle_df = streams.stream_idle_conversations(
            spark, str(tmp_path), f"{tmp_path}/output"
        )
        return [row["request_id"] for row in records(idle_df)]

    assert [
        get_idle_ids_after_request(1, 1, 0),
        get_idle_ids_after_request(2, 2, 31),
        get_idle_ids_after_request(3, 1, 30),
    ] == [[], [1], []]


def test_backlog_is_processed_one_file_per_batch_with_cluster_state_store(
    spark, awkward_dir, tmp_path
):
    tickets = pq.read_table(f"{awkward_dir}/topic_tickets.parquet")
    for batch in (tickets[:100], tickets[100:]):
        deliver(tmp_path, "topic_tickets", batch)
    stream_df = stream_table(spark, str(tmp_path), "topic_tickets", files_per_batch=1)
    with session_settings(spark, CLUSTER_DEFAULTS):
        volume_df = follow_priority_volume(
            stream_df, read_table(spark, awkward_dir, "priority_rules"), str(tmp_path)
        )
    assert_matches_sql(volume_df, streams_sql.DAILY_PRIORITY_VOLUME, awkward_dir)
    assert len(list((tmp_path / "daily_volume").iterdir())) == 2


def test_micro_batch_reprocesses_only_updated_and_pending_conversations(
    spark, tmp_path
):
    # Synthetic requests with no replies, one hour apart.
    start = datetime(2024, 5, 1)
    requests = [
        {
            "request_id": n,
            "conv_id": n,
            "turn": 1,
            "sent_at": start + timedelta(hours=n),
        }
        for n in range(41)
    ]
    for batch in (requests[:40], requests[40:]):
        deliver(tmp_path, "chat_requests", make_arrow_table("chat_requests", batch))
    os.utime(tmp_path / "chat_requests.parquet" / "0.parquet", (time.time() - 60,) * 2)
    idle_df = streams.stream_idle_conversations(
        spark, str(tmp_path), f"{tmp_path}/output", files_per_batch=1
    )
    reprocessed_df = spark.read.parquet(f"{tmp_path}/output/idle_requests/batch-1/*")
    assert idle_df.count() == 40 and [
        row["request_id"] for row in records(reprocessed_df, "request_id")
    ] == [39, 40]


def test_local_stream_sets_state_partitions_without_modifying_session_config(
    spark, awkward_dir, tmp_path
):
    conf_key = "spark.sql.shuffle.partitions"
    with session_settings(spark, {conf_key: "200"}):
        spark.conf.unset(conf_key)
        streams.stream_priority_volume(spark, awkward_dir, str(tmp_path))
        assert spark.conf.get(conf_key, None) is None
    assert (
        len(list(tmp_path.glob("progress/state/0/[0-9]*")))
        == spark.sparkContext.defaultParallelism
    )
