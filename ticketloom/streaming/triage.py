"""Streaming triage: apply the session rules to chat requests as they arrive.

Each conversation's route and highest turn are kept in Spark's state store, so a micro-batch reads only the state of
the conversations it contains. Spark spends milliseconds on each key that it passes to Python or times out. When an
expiry is set, backlog conversations that start and end within one batch are therefore bucketed and store no state.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    every,
    lit,
    pmod,
    struct,
    timestamp_micros,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ticketloom.functions.text import has_text
from ticketloom.models.interfaces import LanguageModel
from ticketloom.operators.budget import TokenBudget
from ticketloom.operators.replier import Replier
from ticketloom.operators.routing import Router
from ticketloom.operators.triage import (
    DECISION,
    ROUTE,
    Decision,
    decide,
    prepare_turns,
    turn_schema,
    with_priority,
)
from ticketloom.streaming.batches import BatchTable, LatestBatch, run_stream
from ticketloom.streaming.ordered import OrderedStream

REQUESTS_PER_BATCH = 200_000
REJECTED_SCHEMA = "request_id bigint, conv_id bigint, turn int"
RESULTS_SCHEMA = f"""{REJECTED_SCHEMA}, outcome string, topic bigint, subtopic string, reused boolean, priority string,
    response string, user_fields array<string>, error string"""

_PASSTHROUGH_COLUMNS = ("request_id", "conv_id", "turn", "message")
_DECISION_OUTPUT_SCHEMA = (
    f"decided struct<{REJECTED_SCHEMA}, message string, {DECISION}>"
)
_STATE_SCHEMA = f"highest_turn int, last_sent bigint, held {ROUTE}"
_TIME_UNIT = timedelta(microseconds=1)
_BUCKETS_PER_BATCH = 512


class StateExpiry(NamedTuple):
    """State TTL settings in event time (`sent_at`), measured against the maximum event time of previous batches.

    A conversation that is inactive for longer than `idle` starts a new session. A request id is retained until the
    maximum event time is `lateness` past it. Older requests can no longer be deduplicated and are written to `overdue`.
    """

    idle: timedelta = timedelta(minutes=30)
    lateness: timedelta = timedelta(days=1)


@dataclass(frozen=True)
class StreamingTriage:
    """Appends each request's triage result to `results` under `folder`. Requests without a message go to `rejected`.

    A batch replayed after a restart calls the model again and overwrites its results, so they stay consistent with the
    stored routes even if the model answers differently. Without an `expiry`, routes and request ids are kept forever.
    A transcript that exceeds the token `budget` is answered from notes on all its chunks, generated once per batch.
    """

    router: Router
    model: LanguageModel
    rules: DataFrame
    folder: str
    context: Sequence[Column | str] = ()
    expiry: StateExpiry | None = None
    budget: TokenBudget | None = None

    def follow(
        self, requests: DataFrame, trigger_interval: str | None = None
    ) -> DataFrame:
        """Triage an ordered source with bounded batch sizes, such as Kafka, and return the results."""
        turns = prepare_turns(requests, self.router, self.context)
        run_stream(
            self._decisions(turns),
            self._handler(requests.sparkSession),
            self.folder,
            trigger_interval,
        )
        return self._results(requests.sparkSession).read()

    def work_off(
        self, requests: DataFrame, requests_per_batch: int = REQUESTS_PER_BATCH
    ) -> DataFrame:
        """Triage a backlog in `request_id` order, regardless of file layout and timestamps, and return the results."""
        prepare = partial(prepare_turns, router=self.router, context=self.context)
        schema = turn_schema(requests, self.context)
        annotate = None
        if self.expiry:
            schema = schema.add("host", "long").add("is_overdue", "boolean")
            annotate = self._survey
        stream = OrderedStream(
            requests,
            "request_id",
            self.folder,
            requests_per_batch,
            prepare,
            schema,
            annotate,
        )
        stream.work_off(
            self._decisions(stream.rows), self._handler(requests.sparkSession)
        )
        return self._results(requests.sparkSession).read()

    def _results(self, spark: SparkSession) -> BatchTable:
        return BatchTable(spark, f"{self.folder}/results", RESULTS_SCHEMA)

    def _survey(self, backlog: DataFrame, ingest_id: int) -> DataFrame:
        """Annotate the requests that need no state with their bucket's grouping key (`host`) or an `is_overdue` flag.

        A conversation needs no state if it falls within one range of the backlog, starts a new session after all
        previous backlogs, and could only be continued by an overdue request. Its `host` is the smallest `conv_id` among
        the stateless conversations in its bucket.
        """
        idle_micros, lateness_micros = (
            duration // _TIME_UNIT for duration in self.expiry
        )
        events = backlog.select(
            "request_id", "conv_id", "range", _sent_at_micros().alias("sent")
        )
        event_time_table = LatestBatch(
            backlog.sparkSession, f"{self.folder}/intake_clock", "sent bigint"
        )
        previous_times = event_time_table.read(before=ingest_id).union(
            self._clock(backlog.sparkSession).read()
        )
        max_sent = F.max("sent").alias("sent")
        current_max = event_time_table.commit(
            ingest_id, events.select("sent").union(previous_times).agg(max_sent)
        ).first()[0]
        previous_max = previous_times.agg(max_sent).first()[0]

        def compute_watermark(event_time: int | None) -> Column:
            return lit(
                None
                if event_time is None
                else (event_time // 1000 - lateness_micros // 1000) * 1000
            ).cast("bigint")

        is_new_session = (
            lit(True)
            if previous_max is None
            else col("sent") - idle_micros > previous_max
        )
        is_self_contained = (
            is_new_session
            & (col("sent") + idle_micros < compute_watermark(current_max))
        ).eqNullSafe(True)
        is_stateless = (
            every(is_self_contained) & (F.min("range") == F.max("range"))
        ).alias("is_whole")
        stateless = (
            events.groupBy("conv_id")
            .agg(F.min("range").alias("range"), is_stateless)
            .where("is_whole")
        )
        bucket_window = Window.partitionBy(
            "range", pmod(xxhash64("conv_id"), lit(_BUCKETS_PER_BATCH))
        )
        bucketed = events.join(
            stateless.withColumn("host", F.min("conv_id").over(bucket_window)),
            ["conv_id", "range"],
            "left",
        )
        annotations = bucketed.select(
            "request_id",
            "range",
            "host",
            (col("sent") <= compute_watermark(previous_max)).alias("is_overdue"),
        )
        return annotations.where("host IS NOT NULL OR is_overdue").dropDuplicates(
            ["request_id"]
        )

    def _clock(self, spark: SparkSession) -> BatchTable:
        return LatestBatch(spark, f"{self.folder}/clock", "sent bigint")

    def _decisions(self, turns: DataFrame) -> DataFrame:
        """Build the decision stream. With an expiry it also emits every input row, as Spark drops late rows silently."""
        sent_micros = _sent_at_micros()
        eligible_turns = turns
        bucket_key = lit(None).cast("bigint")
        if "host" in turns.columns:
            eligible_turns = turns.where("is_overdue IS NOT TRUE")
            bucket_key = col("host")
        # Wrap the route in an array of zero or one elements, because a null would make pandas cast its topic to float.
        offers = array_compact(array("offered")).alias("offers")
        flags = has_text("message").alias("has_text"), bucket_key.isNotNull().alias(
            "is_hosted"
        )
        payload = struct(
            *_PASSTHROUGH_COLUMNS, offers, "context", sent_micros.alias("sent"), *flags
        )
        group_key = coalesce(bucket_key, "conv_id")
        event_time = timestamp_micros(sent_micros).alias("time")
        events = eligible_turns.select(
            group_key.alias("conv_id"), "request_id", event_time, payload.alias("turn")
        )
        if self.expiry:
            # Redelivered rows are identical, so adding event time to the deduplication key only lets their state expire.
            watermarked = events.withWatermark(
                "time", f"{self.expiry.lateness // _TIME_UNIT} microseconds"
            )
            deduplicated = watermarked.dropDuplicates(["request_id", "time"])
            timeout = GroupStateTimeout.EventTimeTimeout
        else:
            deduplicated = events.drop("time").dropDuplicates(["request_id"])
            timeout = GroupStateTimeout.NoTimeout

        conversations = deduplicated.drop("request_id").groupBy("conv_id")
        decisions = conversations.applyInPandasWithState(
            partial(_process_group, Replier(self.model, self.budget), self.expiry),
            _DECISION_OUTPUT_SCHEMA,
            _STATE_SCHEMA,
            "update",
            timeout,
        ).select("decided.*")
        input_rows = turns.select(
            "request_id", "conv_id", "turn", sent_micros.alias("sent")
        )
        return (
            decisions.unionByName(input_rows, allowMissingColumns=True)
            if self.expiry
            else decisions
        )

    def _handler(self, spark: SparkSession) -> Callable[[DataFrame, int], None]:
        results = self._results(spark)
        event_time_table = self._clock(spark)
        rejected, overdue = (
            BatchTable(spark, f"{self.folder}/{name}", REJECTED_SCHEMA)
            for name in ("rejected", "overdue")
        )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if self.expiry:
                previous_max = event_time_table.read(before=batch_id)
                input_rows = batch.where("outcome IS NULL")
                late_rows = input_rows.where(
                    col("sent") + self.expiry.lateness // _TIME_UNIT
                    <= previous_max.scalar()
                )
                overdue.commit(
                    batch_id,
                    late_rows.join(
                        batch.dropna(subset="outcome"), "request_id", "anti"
                    ).distinct(),
                )
                event_time_table.commit(
                    batch_id,
                    input_rows.select("sent")
                    .union(previous_max)
                    .agg(F.max("sent").alias("sent")),
                )
            rejected.commit(batch_id, batch.where("outcome = 'rejected'"))
            results.commit(
                batch_id,
                with_priority(batch.where("outcome != 'rejected'"), self.rules),
                replacing=True,
            )

        return process_batch


def _sent_at_micros() -> Column:
    return call_function(
        "div", col("sent_at") - lit("1970-01-01").cast("timestamp_ntz"), lit(_TIME_UNIT)
    )


def _process_group(
    replier: Replier,
    expiry: StateExpiry | None,
    key: tuple,
    chunks: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Process one conversation's turns in a bounded micro-batch, or all the stateless conversations in a bucket."""
    if state.hasTimedOut:
        state.remove()
        return
    turns = sorted(
        (turn for chunk in chunks for turn in chunk["turn"]),
        key=itemgetter("conv_id", "request_id"),
    )
    if turns[0]["is_hosted"]:
        state.remove()
        conversations = (
            _process_turns(replier, expiry, conv_turns)[0]
            for _, conv_turns in groupby(turns, itemgetter("conv_id"))
        )
        yield pd.DataFrame(
            {"decided": [turn for decisions in conversations for turn in decisions]}
        )
        return

    highest_turn, last_sent, route = state.getOption or (None, None, None)
    decisions, highest_turn, last_sent, route = _process_turns(
        replier, expiry, turns, highest_turn, last_sent, route and route.asDict()
    )
    if highest_turn is not None:
        state.update((highest_turn, last_sent, route))
        if expiry:
            expires_at_ms = (last_sent * _TIME_UNIT + expiry.idle) // timedelta(
                milliseconds=1
            )
            state.setTimeoutTimestamp(
                max(expires_at_ms, state.getCurrentWatermarkMs()) + 1
            )
    yield pd.DataFrame({"decided": decisions})


def _process_turns(
    replier: Replier,
    expiry: StateExpiry | None,
    turns: Iterable[Mapping],
    highest_turn: int | None = None,
    last_sent: int | None = None,
    route: Mapping | None = None,
) -> tuple[list[dict], int | None, int | None, Mapping | None]:
    """Return a conversation's decisions and updated session state. A turn at or below `highest_turn` is marked late."""
    decisions = []
    for turn in turns:
        if expiry and turn["has_text"]:
            # The timeout only evicts state. Ending sessions here makes the output independent of when it fires.
            if (
                last_sent is None
                or turn["sent"] - last_sent > expiry.idle // _TIME_UNIT
            ):
                highest_turn = None
                last_sent = turn["sent"]
                route = None
            last_sent = max(last_sent, turn["sent"])
        if not turn["has_text"] or (
            highest_turn is not None and turn["turn"] <= highest_turn
        ):
            decision = Decision(None, None, "late" if turn["has_text"] else "rejected")
        else:
            turn_input = {
                "offered": next(iter(turn["offers"]), None),
                "context": turn["context"],
            }
            (decision,) = decide([_arrays_to_lists(turn_input)], [route], replier)
            highest_turn = turn["turn"]
            route = decision.held_after()
        decisions.append(
            {
                **{name: turn[name] for name in _PASSTHROUGH_COLUMNS},
                **decision._asdict(),
            }
        )
    return decisions, highest_turn, last_sent, route


def _arrays_to_lists(value: object) -> object:
    """Recursively convert NumPy arrays from pandas to lists, matching the context that models receive elsewhere."""
    if isinstance(value, Mapping):
        return {name: _arrays_to_lists(field) for name, field in value.items()}
    return (
        [_arrays_to_lists(item) for item in value.tolist()]
        if isinstance(value, np.ndarray)
        else value
    )
