"""Scratch storage helpers: shuffle file cleanup and access to the directory shared by all executors."""

import os
from collections.abc import Callable
from functools import wraps
from urllib.parse import quote, urlsplit

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from ticketloom.session import default_setting

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def frees_shuffles(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to delete shuffle files after each step, unless the session config overrides this.

    By default Spark keeps them until the next garbage collection, so disk usage would accumulate across steps.
    Operators never change the config; when calling them directly, you can enable this setting for the whole session.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        with default_setting(spark, SHUFFLE_CLEANUP_CONF, "true"):
            return job(spark, *args, **kwargs)

    return wrapper


def resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to an Arrow file system that tasks can use, and the path within it."""
    if not urlsplit(location).scheme:
        return fs.LocalFileSystem(), os.path.abspath(location)
    return fs.FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )
