"""Apply a language model to a DataFrame of prompts, with validation, retries and a fallback.

Responses are non-deterministic, so materialize a result before reusing it.
"""

import math
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, struct, to_json, when
from pyspark.sql.types import StructType

from ticketloom.functions.batches import batch_udf
from ticketloom.functions.text import digest
from ticketloom.models.concurrency import ConcurrentModel
from ticketloom.models.interfaces import Call, LanguageModel, SamplingSettings
from ticketloom.scaling.lookups import join_lookup
from ticketloom.scaling.ranking import first_per_key
from ticketloom.scaling.sizing import repartition_by_cores
from ticketloom.scaling.storage import (
    find_finished_outputs,
    materialize,
    new_scratch_path,
    scratch_scope,
    write_once,
    written_order,
)

CALLS_PER_TASK = 20_000


class RetryPolicy(NamedTuple):
    """The maximum number of attempts, the delay between them, and the errors that trigger a retry."""

    attempts: int = 3
    pause_seconds: float = 1.5
    after: tuple[str, ...] = ("invalid", "call_failed")


NO_RETRY = RetryPolicy(attempts=1)

# Returns whether a response is valid, given the context of its prompt.
Validator = Callable[[str, Mapping[str, Any]], bool]


class CallResult(NamedTuple):
    """The result of a model call: the response, or the error type and details of the last failed attempt."""

    answer: str | None
    attempts: int
    error: str | None = None
    error_detail: str | None = None


def _outcome(
    call: Call, get_response: Callable[[], object], is_valid: Validator | None
) -> CallResult:
    """Fetch and validate a response, capturing any exception raised by the model in the result."""
    try:
        response = get_response()
        if not isinstance(response, str):
            raise TypeError(f"The model returned {type(response).__name__}, not text.")
    except Exception as exc:
        return CallResult(None, call.attempt, "call_failed", repr(exc))
    if is_valid is None or is_valid(response, call.context):
        return CallResult(response, call.attempt)
    return CallResult(None, call.attempt, "invalid", response)


def call_once(
    model: LanguageModel, calls: list[Call], is_valid: Validator | None = None
) -> list[CallResult]:
    """Execute each call once: concurrently for a `ConcurrentModel`, otherwise sequentially."""
    if isinstance(model, ConcurrentModel):
        response_getters = [future.result for future in model.answer_all(calls)]
    else:
        response_getters = [partial(model, call) for call in calls]
    return [
        _outcome(call, get_response, is_valid)
        for call, get_response in zip(calls, response_getters)
    ]


def call_with_retries(
    model: LanguageModel,
    calls: list[Call],
    retries: RetryPolicy,
    is_valid: Validator | None,
) -> list[CallResult]:
    """Execute all calls, then retry the failed ones as a batch so that each round incurs only one delay."""
    results = call_once(model, calls, is_valid)
    for attempt in range(2, retries.attempts + 1):
        if failed_indices := [
            idx for idx, result in enumerate(results) if result.error in retries.after
        ]:
            time.sleep(retries.pause_seconds)
        retry_calls = [calls[idx]._replace(attempt=attempt) for idx in failed_indices]
        for idx, result in zip(failed_indices, call_once(model, retry_calls, is_valid)):
            results[idx] = result
    return results


def generate(
    df: DataFrame,
    prompt: Column,
    model: LanguageModel,
    settings: SamplingSettings,
    retries: RetryPolicy = NO_RETRY,
    is_valid: Validator | None = None,
    context_cols: Sequence[str] = (),
) -> DataFrame:
    """Call the model for each row and add `answer`, `attempts`, `error` and `error_detail`.

    `context_cols` (all columns by default) are passed as the call's context. If every attempt fails, the row gets a
    null answer and the error 'call_failed' or 'invalid' instead of failing the job.
    """
    result_type = pa.struct(
        {
            "answer": pa.string(),
            "attempts": pa.int32(),
            "error": pa.string(),
            "error_detail": pa.string(),
        }
    )

    @batch_udf("answer string, attempts int, error string, error_detail string")
    def call_model(prompts: pa.Array, contexts: pa.Array) -> pa.Array:
        calls = [
            Call(text, settings, context)
            for text, context in zip(prompts.to_pylist(), contexts.to_pylist())
        ]
        return pa.array(call_with_retries(model, calls, retries, is_valid), result_type)

    result = call_model(prompt, struct(*(context_cols or df.columns)))
    return df.withColumn("_outcome", result).select(*df.columns, "_outcome.*")


def repartition_by_calls(
    df: DataFrame, keys: Sequence[str], calls_per_task: int = CALLS_PER_TASK
) -> DataFrame:
    """Size partitions by number of model calls rather than by bytes, as Spark would. `keys` must identify a row."""
    df = materialize(df)
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(df.count() / calls_per_task),
    )
    return df.repartition(num_partitions, *keys)


class AnswerStore:
    """An append-only cache of model responses, keyed by `keys` and stored as a directory of immutable parts.

    `schema` defines the stored columns and must include `error`. Failed rows are kept for auditing. They count as
    answered only if `failures_are_final` is set; otherwise the next run retries them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        failures_are_final: bool = False,
    ):
        self._spark = spark
        self._folder = path
        self._schema = StructType.fromDDL(schema)
        self._keys = list(keys)
        self._is_answered = lit(failures_are_final) | col("error").isNull()

    def _parts(self) -> list[str]:
        return list(find_finished_outputs(self._spark, f"{self._folder}/*").values())

    def _scan(self, part_paths: list[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*part_paths)

    def is_new(self) -> bool:
        """Return True if nothing has been written to the store yet."""
        return not self._parts()

    def read(self) -> DataFrame:
        """Return one row per answered key."""
        return self._scan(self._parts()).filter(self._is_answered)

    def add(self, df: DataFrame) -> str:
        """Append rows as a new part and return its path. Their keys must not already be answered."""
        part_path = f"{self._folder}/wave-{uuid.uuid4().hex[:12]}"
        return write_once(self._spark, part_path, df.to(self._schema).write.parquet)

    def unanswered(self, requests: DataFrame) -> DataFrame:
        """Return the requests whose keys have no stored answer."""
        return (
            requests
            if self.is_new()
            else requests.join(self.read(), self._keys, "left_anti")
        )

    def complete(
        self,
        requests: DataFrame,
        generate_fn: Callable[[DataFrame], DataFrame],
        calls_per_task: int = CALLS_PER_TASK,
        in_order: bool = False,
    ) -> DataFrame:
        """Run `generate_fn` on the unanswered `requests` (one per key) and return the rows that remain unanswered.

        Requests are processed in batches of one task per core. Each batch is saved on completion, so an interruption
        loses at most one. Set `in_order` to process batches in key order when requests depend on earlier answers.
        """
        num_cores = self._spark.sparkContext.defaultParallelism
        part_paths = []
        pending = self.unanswered(requests)
        with scratch_scope(self._spark):
            staging_path = new_scratch_path(self._spark)
            reader = self._spark.read.schema(pending.schema)
            queue = pending.orderBy(self._keys) if in_order else pending
            queue.write.option("maxRecordsPerFile", calls_per_task).parquet(
                staging_path
            )
            files = sorted(reader.parquet(staging_path).inputFiles(), key=written_order)
            for start in range(0, len(files), num_cores):
                batch = reader.parquet(*files[start : start + num_cores])
                if not batch.isEmpty():
                    part_paths.append(
                        self.add(generate_fn(repartition_by_cores(batch, *self._keys)))
                    )
        return self._scan(part_paths).filter(~self._is_answered)


def compute_per_distinct_value(
    df: DataFrame,
    inputs: Sequence[Column],
    transform: Callable[[DataFrame], DataFrame],
    output_cols: list[str],
) -> DataFrame:
    """Run an expensive `transform` once per distinct value of `inputs` and join its `output_cols` back to every row.

    `inputs` must be named columns. The results are materialized, so identical inputs get identical results and later
    actions do not recompute them.
    """

    def build_join_key(columns: Sequence[Column | str]) -> Column:
        return digest(to_json(struct(*columns))).alias("_value")

    distinct_inputs = df.groupBy(*inputs).agg(count("*").alias("copies"))
    input_cols = distinct_inputs.columns[:-1]
    results = materialize(
        transform(repartition_by_calls(distinct_inputs, input_cols)).select(
            build_join_key(input_cols), "copies", *output_cols
        )
    )
    return join_lookup(
        df.select("*", build_join_key(inputs)), results, ["_value"], frequency="copies"
    ).drop("_value", "copies")


def collect_recorded_attempts(
    replies: DataFrame, keys: list[str], max_attempts: int = RetryPolicy().attempts
) -> DataFrame:
    """Return one row per logged prompt and `keys`, with a `recorded` array of replies in attempt order for replay."""
    by_attempt = [
        F.max(when(col("attempt") == n, col("reply")))
        for n in range(1, max_attempts + 1)
    ]
    return replies.groupBy("prompt_id", *keys).agg(array(*by_attempt).alias("recorded"))


def with_recorded_attempts(
    df: DataFrame, replies: DataFrame, task: str, keys: list[str]
) -> DataFrame:
    """Left join the `recorded` replies of the first prompt logged for `task` under each key."""
    prompts = collect_recorded_attempts(replies.filter(col("task") == task), keys)
    return df.join(
        first_per_key(prompts, keys, "prompt_id").drop("prompt_id"), keys, "left"
    )
