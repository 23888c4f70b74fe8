"""Helpers for building small tables and for comparing results."""

import csv
import io
import json
import math
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketloom.models.interfaces import Call, LanguageModel
from ticketloom.sources.schemas import SCHEMAS


def data_dir(scale: str) -> str:
    """Return the test data directory for the given scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def records(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect the rows as dictionaries, sorted by the given columns."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in sort_columns]
    )


def read_table_records(directory: str, name: str) -> list[dict]:
    """Read a Parquet table as a list of dictionaries, without Spark."""
    return pq.read_table(f"{directory}/{name}.parquet").to_pylist()


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema; omitted columns are null."""
    return pa.Table.from_pylist(
        rows, pq.read_schema(f"{data_dir('sf0.001')}/{name}.parquet")
    )


def make_table_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the named input table's schema; omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Build a small DataFrame through Arrow so that Spark has size statistics for it."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def write_tables(directory: Path, **tables: list[dict]) -> str:
    """Write every input table as Parquet, empty unless its rows are given, and return the directory."""
    directory.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def run_sql(sql: str, directory: str) -> pa.Table:
    """Run a DuckDB query against the tables in a directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{directory}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return type(left) is type(right) and left == right


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that both lists contain the same rows in any order, within floating-point tolerance."""

    def sort_rows(rows: list[dict]) -> list[list]:
        values = [list(row.values()) for row in rows]
        return sorted(
            values,
            key=lambda row: repr(
                [value for value in row if not isinstance(value, float)]
            ),
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row!r} differs from {expected_row!r}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, sql: str, directory: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the reference SQL result."""
    expected = run_sql(sql, directory)
    assert result_df.columns == expected.column_names
    assert_same_rows(records(result_df), expected.to_pylist())


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


def evaluate_expression(
    spark: SparkSession, expression: Column, values: list, value_type: str = "string"
) -> list:
    """Evaluate the expression for each input, exposed as the column `value`, preserving input order."""
    df = frame(spark, list(enumerate(values)), f"place int, value {value_type}")
    return [
        row["result"]
        for row in records(df.select("place", expression.alias("result")), "place")
    ]


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by `explain`."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def axis_vector(axis: int, dim: int = 64, length: float = 1.0) -> list[float]:
    """Return a one-hot vector along `axis`, scaled to `length`."""
    return [length if i == axis else 0.0 for i in range(dim)]


def with_call_logging(log_dir: Path, model: LanguageModel) -> LanguageModel:
    """Wrap the model to log each call to its own file in `log_dir`, on either the driver or an executor."""
    log_dir.mkdir(exist_ok=True)

    def call_and_log(call: Call) -> str:
        entry = {**call._asdict(), "settings": call.settings._asdict()}
        (log_dir / uuid.uuid4().hex).write_text(json.dumps(entry))
        return model(call)

    return call_and_log


def read_logged_calls(log_dir: Path) -> list[dict]:
    """Read the calls logged by `with_call_logging`."""
    return [json.loads(path.read_text()) for path in log_dir.iterdir()]


def list_data_files(directory: Path) -> list[Path]:
    """List the part files in a Spark output directory, sorted by name."""
    return sorted(directory.glob("part-*"))


def read_json_lines(directory: Path) -> list[dict]:
    """Read the records from a directory of JSON Lines files, without Spark."""
    return [
        json.loads(line)
        for path in list_data_files(directory)
        for line in path.read_bytes().splitlines()
    ]


def read_json_arrays(directory: Path) -> list[dict]:
    """Read the records from a directory of JSON array files, without Spark."""
    return [
        record
        for path in list_data_files(directory)
        for record in json.loads(path.read_bytes())
    ]


def read_csv_rows(directory: Path) -> list[dict]:
    """Read the rows from a directory of CSV files with headers, without Spark."""
    buffers = (
        io.StringIO(path.read_bytes().decode(), newline="")
        for path in list_data_files(directory)
    )
    return [row for buffer in buffers for row in csv.DictReader(buffer)]
