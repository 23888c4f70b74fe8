"""Read input tables by name from a data directory of Parquet, CSV or JSON files."""

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from ticketloom.scaling.sizing import (
    REPARTITION_THRESHOLD_BYTES,
    repartition_by_cores,
    estimate_size_bytes,
)
from ticketloom.scaling.storage import exists
from ticketloom.sources.csv_files import read_csv
from ticketloom.sources.json_files import read_json, read_json_lines
from ticketloom.sources.schemas import SCHEMAS

_READERS = {
    "parquet": lambda spark, path, schema: spark.read.schema(schema).parquet(path),
    "csv": read_csv,
    "jsonl": read_json_lines,
    "json": read_json,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, `.csv`, `.jsonl` or `.json` (a file or a folder) with its declared schema."""
    for suffix, reader in _READERS.items():
        path = f"{data_dir}/{name}.{suffix}"
        if exists(spark, path):
            return reader(spark, path, SCHEMAS[name])
    raise FileNotFoundError(
        f"{data_dir} has no table {name} in any of the formats {', '.join(_READERS)}."
    )


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning across cores if it is too small for Spark to split."""
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(df) > REPARTITION_THRESHOLD_BYTES
        or len(df.inputFiles()) >= num_cores
    ):
        return df
    return repartition_by_cores(df, df.columns[0])


def read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lexicon's stop words as a DataFrame with a single `token` column."""
    return read_table(spark, data_dir, "lexicon").filter("is_stop").select("token")


def load_english_stop_words(spark: SparkSession) -> DataFrame:
    """Return Spark's default English stop words in a `token` column, for jobs that have no lexicon."""
    return spark.createDataFrame(
        pa.table({"token": StopWordsRemover.loadDefaultStopWords("english")})
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read `<name>.parquet` as a stream. Each file is processed once, oldest first, regardless of its age."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A glob may match a single file, whereas a plain stream path must be a folder.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
