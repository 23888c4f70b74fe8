"""Detect conversations that go idle before they are solved.

A conversation's state is its list of session windows: periods of activity with no gap longer than the timeout, each
stored as its start time and last request. This state is independent of arrival order and duplicate deliveries. Only
the last request of a session can be idle. Each micro-batch reads only the state of the conversations it contains and
the requests that had not yet timed out before it.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import timedelta
from functools import partial
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ticketloom.functions.replies import parse_chat_reply
from ticketloom.scaling.storage import materialize
from ticketloom.streaming.batches import BatchTable, LatestBatch, run_stream

IDLE_STATUS_SCHEMA = "request_id bigint, conv_id bigint, turn int, expired_at timestamp_ntz, resumed boolean, idle boolean"

_STATE_SCHEMA = "spells array<array<bigint>>"
_SESSION_END_SCHEMA = "request_id bigint, conv_id bigint, turn int, sent bigint, resumed boolean, unanswered boolean"
_TIME_UNIT = timedelta(microseconds=1)


class _SessionWindow(NamedTuple):
    """A session's last request and start time, in epoch microseconds. Sessions sort by their last request."""

    sent: int
    request_id: int
    turn: int
    solved: int
    first_sent: int


def stream_idle_requests(
    requests: DataFrame,
    folder: str,
    timeout: timedelta = timedelta(minutes=30),
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain and return a table of unsolved requests with no follow-up within `timeout`.

    Timeouts are measured against the maximum `sent_at` seen. A late-arriving request can retract an idle status.
    """
    pending_table = LatestBatch(
        requests.sparkSession, f"{folder}/waiting", _SESSION_END_SCHEMA
    )
    status_table = BatchTable(
        requests.sparkSession,
        f"{folder}/idle_requests",
        IDLE_STATUS_SCHEMA,
        ["request_id"],
    )
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    timeout_micros = timeout // _TIME_UNIT

    def upsert_batch(changed: DataFrame, batch_id: int) -> None:
        unchanged = pending_table.read(before=batch_id).join(
            changed, "request_id", "anti"
        )
        session_ends = materialize(changed.unionByName(unchanged))
        # The most recent request is always still pending, so the maximum event time needs no separate table.
        max_event_time = lit(session_ends.agg(F.max("sent")).first()[0])
        expiry = col("sent") + timeout_micros
        expired_at = epoch + lit(_TIME_UNIT) * expiry
        is_idle = col("unanswered") & (expiry < max_event_time)
        status_table.commit(
            batch_id,
            session_ends.withColumns({"expired_at": expired_at, "idle": is_idle}),
        )
        pending_table.commit(batch_id, session_ends.where(expiry >= max_event_time))

    sent_micros = call_function("div", col("sent_at") - epoch, lit(_TIME_UNIT)).alias(
        "sent"
    )
    is_solved = (
        (parse_chat_reply("reply")["outcome"] == "solved").cast("int").alias("solved")
    )
    conversations = requests.select(
        "conv_id", sent_micros, "request_id", "turn", is_solved
    ).groupBy("conv_id")
    changes = conversations.applyInPandasWithState(
        partial(_update_session_windows, timeout_micros),
        _SESSION_END_SCHEMA,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    run_stream(changes, upsert_batch, folder, trigger_interval)
    return status_table.read().where("idle").drop("idle")


def _update_session_windows(
    patience: int, key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge a conversation's new requests into its session windows and emit the session ends whose status changed."""
    sessions = (
        [_SessionWindow(*fields) for fields in state.get[0]] if state.exists else []
    )
    old_statuses = _get_session_end_statuses(sessions)
    for chunk in chunks:
        for fields in zip(
            *(
                chunk[name].tolist()
                for name in ("sent", "request_id", "turn", "solved", "sent")
            )
        ):
            request = _SessionWindow(*fields)
            low = bisect_left(
                sessions, request.sent - patience, key=lambda session: session.sent
            )
            high = bisect_right(
                sessions,
                request.sent + patience,
                key=lambda session: session.first_sent,
            )
            overlapping = [request, *sessions[low:high]]
            sessions[low:high] = [
                max(overlapping)._replace(
                    first_sent=min(session.first_sent for session in overlapping)
                )
            ]
    state.update(([list(session) for session in sessions],))

    new_statuses = dict.fromkeys(
        old_statuses, (True, False)
    ) | _get_session_end_statuses(sessions)
    changed = [
        (*request, *key, *status)
        for request, status in new_statuses.items()
        if old_statuses.get(request) != status
    ]
    if changed:
        yield pd.DataFrame(
            changed,
            columns=["sent", "request_id", "turn", "conv_id", "resumed", "unanswered"],
        )


def _get_session_end_statuses(
    sessions: list[_SessionWindow],
) -> dict[tuple, tuple[bool, bool]]:
    """Map each session's last request to two flags: whether the conversation resumed, and whether it was unsolved."""
    return {
        session[:3]: (session is not sessions[-1], not session.solved)
        for session in sessions
    }
