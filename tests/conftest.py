"""Shared pytest fixtures for the Spark session and test data directories."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.awkward_rows import EDGE_CASE_ROWS
from tests.support import make_arrow_table, data_dir, session_settings
from ticketloom.session import build_session
from ticketloom.sources.schemas import SCHEMAS


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.driver.memory": "3g",
        # Tests run thousands of tiny plans once each, so the JVM's slow optimising JIT compiler (C2) never pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so that operators use their large-table code paths."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the smallest test tables with the edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("awkward")
    for table_name in SCHEMAS:
        edge_case_table = make_arrow_table(
            table_name, EDGE_CASE_ROWS.get(table_name, [])
        )
        base_table = pq.read_table(f"{data_dir('sf0.001')}/{table_name}.parquet").cast(
            edge_case_table.schema
        )
        pq.write_table(
            pa.concat_tables([edge_case_table, base_table]),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return a directory of tables large enough to evaluate fitted models."""
    return data_dir("sf0.01")
