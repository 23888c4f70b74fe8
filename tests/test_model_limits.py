"""Tests for model call timeouts, concurrency limits and prompt budgets. All tickets and chats are synthetic."""

import json
import re
import threading
import time

import pytest

from tests.support import frame, records, write_tables
from ticketloom.models.concurrency import ConcurrentModel
from ticketloom.models.interfaces import Call, SamplingSettings
from ticketloom.operators.generation import RetryPolicy, call_with_retries, call_once
from ticketloom.plans import summaries


def make_calls(prompts) -> list[Call]:
    return [Call(str(prompt), SamplingSettings(1), {}) for prompt in prompts]


def write_tickets(tmp_path, *descriptions: str) -> str:
    tickets = [
        {"ticket_id": n, "description": text, "category": "Orders"}
        for n, text in enumerate(descriptions)
    ]
    return write_tables(tmp_path / "data", tickets=tickets)


def test_calls_run_in_parallel_up_to_concurrency_limit():
    barrier = threading.Barrier(4, timeout=5)
    in_flight = set()
    in_flight_counts = []

    def model(call):
        in_flight.add(call.prompt)
        barrier.wait()
        in_flight_counts.append(len(in_flight))
        in_flight.remove(call.prompt)
        return call.prompt

    outcomes = call_once(ConcurrentModel(model, concurrency=4), make_calls(range(40)))
    assert [outcome.answer for outcome in outcomes] == list(
        map(str, range(40))
    ) and max(in_flight_counts) == 4


def test_timed_out_call_is_retried_and_thread_count_stays_bounded():
    test_done = threading.Event()

    def model(call):
        return (
            "ok" if call.attempt > 1 or call.prompt == "quick" else test_done.wait(30)
        )

    limited = ConcurrentModel(
        model,
        concurrency=2,
        deadline_seconds=0.3,
        max_threads=threading.active_count() + 8,
    )
    outcomes = call_with_retries(
        limited, make_calls(["slow", "quick"]), RetryPolicy(2, 0), None
    )
    assert [outcome[:3] for outcome in outcomes] == [("ok", 2, None), ("ok", 1, None)]
    assert {
        outcome.error for outcome in call_once(limited, make_calls(range(5_000)))
    } == {"call_failed"}
    assert threading.active_count() <= limited.max_threads
    test_done.set()


def test_text_the_model_cannot_shorten_fails_the_row_not_the_job(spark, tmp_path):
    data_dir = write_tickets(tmp_path, "word " * 500, "Add rice")
    result = summaries.summarize_long_threads(
        spark, data_dir, str(tmp_path), lambda call: call.context["description"]
    )
    assert [row["summary"] for row in records(result, "ticket_id")] == [
        None,
        "Add rice",
    ]
    stored = records(spark.read.parquet(f"{tmp_path}/summary_store/wave-*/*"))
    assert {row["error"] for row in stored} == {None, "too_long"}
