"""Words are the runs of characters between ASCII white space, in columns and in tasks alike."""

from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_extract_all, translate

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str) -> Column:
    """A column as text, empty where it is null."""
    return coalesce(col(name).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """The text with A to Z in lower case, and all other letters as they are."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def words(text: Column | str) -> Column:
    """The words of a text. Null has none."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to a word."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For texts laid end to end: each word's first byte, its length, and the texts' offsets counted in words."""
    inside = np.concatenate([[False], is_word_byte(data), [False]])
    edges = inside[1:] != inside[:-1]
    edges[offsets] = True
    starts = np.flatnonzero(edges & inside[1:])
    stops = np.flatnonzero(edges & inside[:-1])
    return starts, stops - starts, np.searchsorted(starts, offsets)
