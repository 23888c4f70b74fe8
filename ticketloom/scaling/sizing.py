"""Size checks for choosing between a small-table fast path and a scalable fallback."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from ticketloom.scaling.storage import materialize

MAX_COLLECTED_ROWS = 1_000_000
REPARTITION_THRESHOLD_BYTES = 64 * 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size from Spark's plan statistics: measured for file scans, estimated for derived DataFrames."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the table is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def materialize_unless_small(df: DataFrame) -> DataFrame:
    """Return `df` unchanged if it is broadcastable, otherwise materialize it to get accurate size statistics."""
    return df if is_broadcastable(df) else materialize(df)


def collect_bounded(
    df: DataFrame, max_rows: int = MAX_COLLECTED_ROWS
) -> pa.Table | None:
    """Collect `df` as an Arrow table, or return None if it exceeds `max_rows`. Fetches at most one extra row."""
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def repartition_by_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to one partition per core. Hashing `keys` keeps Spark from merging this with a shuffle on them."""
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, xxhash64(*keys)
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition `df` across all cores if it is too small for Spark to split. Larger inputs are returned unchanged."""
    return (
        df
        if estimate_size_bytes(df) > REPARTITION_THRESHOLD_BYTES
        else repartition_by_cores(df, *keys)
    )
