"""Shared storage utilities: scratch tables that survive executor loss, and exactly-once output writes."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ticketloom.session import is_local

FINISHED_MARKER = "_FINISHED"

_RUN_FOLDER = f"ticketloom-{uuid.uuid4().hex}"
_scoped_scratch: ContextVar[str | None] = ContextVar("scoped_scratch", default=None)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def written_order(file: str) -> tuple[int, int]:
    """Parse a Spark part file name into its partition ID and its file index within that partition."""
    partition_id, file_index = re.search(
        r"part-(\d+)-[^/]*[-.]c(\d+)\.[^/]*$", file
    ).groups()
    return int(partition_id), int(file_index)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach: `spark.checkpoint.dir`, or a temporary one in local mode."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="ticketloom-"))
    return spark_context.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this run's scratch folder, which is deleted when the application exits."""
    root = _scoped_scratch.get()
    if root is None:
        root = f"{get_shared_folder(spark)}/{_RUN_FOLDER}"
        file_system, hadoop_path = _resolve_hadoop_path(spark, root)
        if not file_system.exists(hadoop_path):
            file_system.mkdirs(hadoop_path)
            file_system.deleteOnExit(hadoop_path)
    return f"{root}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created inside the block on exit, so that they don't accumulate in long-running jobs."""
    root = new_scratch_path(spark)
    file_system, hadoop_path = _resolve_hadoop_path(spark, root)
    file_system.mkdirs(hadoop_path)
    token = _scoped_scratch.set(root)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        file_system.delete(hadoop_path, True)


def scope_runner() -> Callable:
    """Return a function that runs a callable in the current scratch scope, even when invoked from a nested scope."""
    return copy_context().run


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new scratch path."""
    return output_dir or new_scratch_path(spark)


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as Parquet to a new path and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared scratch storage and read it back.

    This truncates the lineage in a way that survives executor loss, keeps model calls from being re-evaluated,
    and replaces Spark's size estimate with the measured file size.
    """
    return save_table(rows, new_scratch_path(rows.sparkSession))


def materialize_and_clean_up(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by `build_fn` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return save_table(build_fn(), path)


def create_folder_with_cleanup(spark: SparkSession, path: str) -> Callable[[], object]:
    """Create a folder and return a callback that deletes it. The callback is a no-op if the folder already existed."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    was_created = not file_system.exists(hadoop_path) and file_system.mkdirs(
        hadoop_path
    )
    return lambda: was_created and file_system.delete(hadoop_path, True)


def find_finished_outputs(spark: SparkSession, pattern: str) -> dict[str, str]:
    """Map the name of each `write_once` folder matching `pattern` to the path of its latest finished attempt."""
    attempt_paths = (
        marker_path.rsplit("/", 1)[0]
        for marker_path in glob_paths(spark, f"{pattern}/attempt-*/{FINISHED_MARKER}")
    )
    return {
        attempt_path.rsplit("/", 2)[1]: attempt_path for attempt_path in attempt_paths
    }


def write_once(
    spark: SparkSession, folder: str, write_fn: Callable[[str], object]
) -> str:
    """Call `write_fn(path)` unless `folder` already has a finished attempt, and return the finished attempt's path.

    Each attempt writes to a unique path and gets a marker file only on completion. Nothing is renamed or
    overwritten, which keeps this safe on object stores, and partial writes are never read.
    """
    finished_outputs = find_finished_outputs(spark, folder)
    return (
        next(iter(finished_outputs.values()))
        if finished_outputs
        else write_new_version(spark, folder, write_fn)
    )


def write_new_version(
    spark: SparkSession, folder: str, write_fn: Callable[[str], object]
) -> str:
    """Write a new attempt under `folder` and return its path. Once finished, it supersedes all earlier attempts."""
    attempt_path = f"{folder}/attempt-{len(glob_paths(spark, f'{folder}/attempt-*')):04}-{uuid.uuid4().hex[:8]}"
    write_fn(attempt_path)
    file_system, marker_path = _resolve_hadoop_path(
        spark, f"{attempt_path}/{FINISHED_MARKER}"
    )
    file_system.create(marker_path, False).close()
    return attempt_path


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(len(targets)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
