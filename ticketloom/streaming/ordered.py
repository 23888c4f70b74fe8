"""Process a backlog in key order, regardless of how its rows are distributed across files.

Spark reads a stream's files by modification time, which is arbitrary after a parallel write. An ingestion stream
therefore reads all new files at once and range-partitions their rows by key. A second stream processes an inbox
folder, and each of its micro-batches ends by publishing the next range to that inbox. It does not list files while a
batch is running, so it never sees a partial range.
"""

import math
from collections import deque
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ticketloom.scaling.sizing import repartition_by_cores
from ticketloom.scaling.storage import (
    create_folder_with_cleanup,
    glob_paths,
    find_finished_outputs,
    scratch_scope,
    write_once,
    written_order,
)
from ticketloom.streaming.batches import start_stream


class OrderedStream:
    """Reorders the `source` stream into `rows`, whose batches are ascending key ranges of about `rows_per_batch` rows.

    `source` must not limit its batch size. Before a range is written to the inbox it passes through `prepare`, which
    takes a static DataFrame and returns the columns of `schema`. After a restart, a batch may contain duplicate rows.

    `annotate` receives all rows of an ingestion batch, each with its `range`, and the batch id. It returns at most one
    annotation per key, including the key and range. Any other columns are joined to the prepared rows and must be in
    `schema`.
    """

    def __init__(
        self,
        source: DataFrame,
        key: str,
        folder: str,
        rows_per_batch: int,
        prepare: Callable[[DataFrame], DataFrame],
        schema: StructType,
        annotate: Callable[[DataFrame, int], DataFrame] | None = None,
    ):
        self._spark = source.sparkSession
        self._arrivals = source
        self._key = key
        self._folder = folder
        self._rows_per_batch = rows_per_batch
        self._prepare = prepare
        self._survey = annotate
        self._waiting: deque[tuple[str, str]] = deque()
        self._served: set[int] = set()
        self._removers: list[tuple[float, Callable[[], object]]] = []
        self.rows = self._spark.readStream.schema(schema).parquet(
            f"{folder}/inbox/*/*/rows"
        )

    def work_off(
        self, results: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Run `results`, a stream derived from `rows`, over all available input, as `run_stream` would.

        Staged copies written by this run are deleted as soon as no batch can need them again.
        """

        def process_and_advance(batch: DataFrame, batch_id: int) -> None:
            process_batch(batch, batch_id)
            write_once(
                self._spark, f"{self._folder}/handled/{batch_id}", lambda path: None
            )
            self._release(batch_id + 1)
            self._remove_copies(before=batch_id - 1)

        self._take_in()
        self._release(
            1
            + max(
                map(
                    int, find_finished_outputs(self._spark, f"{self._folder}/handled/*")
                ),
                default=-1,
            )
        )
        query = start_stream(
            results, process_and_advance, self._folder, processingTime="0 seconds"
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        self._remove_copies()

    def _take_in(self) -> None:
        """Partition new rows into one file per key range, and queue the ranges that no run has published yet."""

        def partition_backlog(backlog: DataFrame, ingest_id: int) -> None:
            def write_ranges(path: str) -> None:
                ranges = backlog.repartitionByRange(
                    math.ceil(backlog.count() / self._rows_per_batch) or 1, self._key
                )
                self._write_copy(ranges, path, math.inf)
                if self._survey:
                    staged = self._spark.read.schema(backlog.schema).parquet(
                        f"{path}/rows"
                    )
                    annotations = self._survey(
                        staged.withColumn("range", col("_metadata.file_name")),
                        ingest_id,
                    )
                    annotations_by_range = annotations.repartition(
                        "range"
                    ).sortWithinPartitions("range")
                    self._write_copy(annotations_by_range, f"{path}/notes", math.inf)

            write_once(self._spark, f"{self._folder}/ranges/{ingest_id}", write_ranges)

        writer = self._arrivals.writeStream.foreachBatch(partition_backlog).trigger(
            availableNow=True
        )
        writer.option(
            "checkpointLocation", f"{self._folder}/intake"
        ).start().awaitTermination()

        published = dict(
            name.split("_")
            for name in find_finished_outputs(self._spark, f"{self._folder}/inbox/*")
        )
        ingest_paths = find_finished_outputs(self._spark, f"{self._folder}/ranges/*")
        ranges = [
            (f"{ingest_id}-{written_order(file)[0]}", file)
            for ingest_id in sorted(ingest_paths, key=int)
            for file in sorted(
                glob_paths(self._spark, f"{ingest_paths[ingest_id]}/rows/part-*"),
                key=written_order,
            )
        ]
        self._waiting = deque(entry for entry in ranges if entry[0] not in published)
        self._served = set(map(int, published.values()))

    def _release(self, batch_id: int) -> None:
        """Publish the next range to the inbox, unless a previous attempt already did so for this batch."""
        if self._waiting and batch_id not in self._served:
            range_name, file = self._waiting.popleft()
            self._served.add(batch_id)
            df = repartition_by_cores(
                self._spark.read.schema(self._arrivals.schema).parquet(file), self._key
            )
            with scratch_scope(self._spark):
                folder = f"{self._folder}/inbox/{range_name}_{batch_id}"
                write_once(
                    self._spark,
                    folder,
                    lambda path: self._write_copy(
                        self._noted(df, file), path, batch_id
                    ),
                )

    def _noted(self, df: DataFrame, file: str) -> DataFrame:
        """Prepare a range's rows and left-join any annotations from its ingestion batch."""
        prepared, (ingest_path, _, file_name) = self._prepare(df), file.rsplit("/", 2)
        if not (paths := glob_paths(self._spark, f"{ingest_path}/notes/rows")):
            return prepared
        annotations = (
            self._spark.read.parquet(*paths)
            .filter(col("range") == file_name)
            .drop("range")
        )
        return prepared.join(annotations.hint("shuffle_hash"), self._key, "left")

    def _write_copy(self, df: DataFrame, path: str, retain_until_batch: float) -> None:
        self._removers.append(
            (
                retain_until_batch,
                create_folder_with_cleanup(self._spark, f"{path}/rows"),
            )
        )
        df.write.option("maxRecordsPerFile", 0).parquet(f"{path}/rows", mode="append")

    def _remove_copies(self, before: int | None = None) -> None:
        for entry in [
            entry for entry in self._removers if before is None or entry[0] < before
        ]:
            self._removers.remove(entry)
            entry[1]()
