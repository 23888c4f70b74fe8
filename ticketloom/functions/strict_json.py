"""Strict JSON parsing for text that may be malformed.

Spark's built-in parser is permissive: it ignores trailing text, coerces numbers to strings and keeps duplicate
keys. Separating valid from invalid records requires standard-compliant parsing, so it runs on Arrow batches instead.
"""

import json
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ticketloom.functions.batches import batch_udf

# Sentinel for invalid JSON. None cannot be used because null is a valid JSON value.
INVALID = NotImplemented


def load_strict(text: str, nan_is_null: bool = False) -> object:
    """Parse the text as exactly one standard JSON value, returning `INVALID` on failure."""

    def parse_constant(name: str) -> None:
        if not (nan_is_null and name == "NaN"):
            raise ValueError(f"{name} is not standard JSON.")

    try:
        return json.loads(text, parse_constant=parse_constant, parse_int=float)
    except (ValueError, RecursionError):
        return INVALID


def sanitize_string(value: object) -> str | None:
    """Replace lone surrogates with U+FFFD so the string can be stored. Return None for non-strings."""
    if not isinstance(value, str):
        return None
    return value if value.isascii() else re.sub(r"[\ud800-\udfff]", "\ufffd", value)


def parse_to_struct(
    parser: Callable[[str | None], object], schema: str, text: Column | str
) -> Column:
    """Apply `parser` to a text column and return a struct column. Duplicates within a batch are parsed once."""
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    @batch_udf(struct_type)
    def parse_json(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode(null_encoding="encode")
        parsed = [
            parser(distinct_text) for distinct_text in encoded.dictionary.to_pylist()
        ]
        return pa.array(parsed, arrow_type).take(encoded.indices)

    return parse_json(text)
