"""SparkSession creation and default configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

RUNTIME_DEFAULTS = {
    # Building the ICU case tables adds about ten seconds to the first lower() call in each new JVM;
    # the JVM's built-in Unicode mappings are sufficient.
    "spark.sql.icu.caseMappings.enabled": "false",
}

CLUSTER_DEFAULTS = {
    # Streaming state holds one row per description or request, which quickly outgrows the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("ticketloom").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime defaults to a session without overriding explicitly set values."""
    defaults = (
        RUNTIME_DEFAULTS if is_local(spark) else RUNTIME_DEFAULTS | CLUSTER_DEFAULTS
    )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a config value for the duration of the block, unless it is already set."""
    is_unset = spark.conf.get(key, None) is None
    if is_unset:
        spark.conf.set(key, value)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")
