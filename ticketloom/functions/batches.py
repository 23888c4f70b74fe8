"""Vectorized Python UDFs, for the few steps that built-in expressions cannot handle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType


def batch_udf(
    return_type: DataType | str,
) -> Callable[[Callable], Callable[..., Column]]:
    """Return a decorator that turns a function of Arrow arrays into a UDF that evaluates each row only once.

    The UDF is marked non-deterministic because Spark duplicates a deterministic call into every filter on its result.
    """
    return lambda func: arrow_udf(func, return_type).asNondeterministic()
