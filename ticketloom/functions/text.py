"""Text trimming, tokenising and concatenation. Whitespace and letters follow the Unicode definitions."""

import unicodedata
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    sha2,
    transform,
    translate,
    unhex,
)

Text = Column | str

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
LETTERS = r"\p{L}"
WORD_CHARACTERS = r"\p{L}\p{N}_"
SEPARATOR = " | "


def with_boundaries(pattern: str, char_class: str) -> str:
    """Build a Java regex that matches `pattern` only when neither adjacent character is in `char_class`."""
    # Java's lookbehind only steps by code point if the pattern contains one above U+FFFF, so include such a letter.
    return f"(?<![{char_class}\U00010000]){pattern}(?![{char_class}])"


def strip(text: Text) -> Column:
    """Remove leading and trailing whitespace. Spark's `trim` only removes plain spaces."""
    return btrim(text, lit(WHITE_SPACE))


def has_text(text: Text) -> Column:
    """Check whether the text contains a non-whitespace character. Return false for null."""
    return coalesce(regexp_like(text, lit(r"(?U)\S")), lit(False))


def trim_and_lower(text: Text) -> Column:
    """Trim and lowercase the text for comparisons that ignore case and padding."""
    return lower(strip(text))


def digest(text: Text) -> Column:
    """Return the binary SHA-256 hash of the text, used as a compact key in shuffles and lookup tables."""
    return unhex(sha2(text, 256))


def split_words(text: Text) -> Column:
    """Split the text on whitespace."""
    return regexp_extract_all(text, lit(r"(?U)\S+"), 0)


def truncate_words(text: Text, max_words: int) -> Column:
    """Return the first `max_words` words, joined by single spaces."""
    return array_join(F.slice(split_words(text), 1, max_words), " ")


def words(text: Text, min_length: int = 1) -> Column:
    """Extract lowercase tokens of letters, digits and underscores with at least `min_length` characters."""
    return regexp_extract_all(
        lower(text), lit(f"[{WORD_CHARACTERS}]{{{min_length},}}"), 0
    )


def letter_tokens(text: Text, min_length: int = 2, max_length: int = 15) -> Column:
    """Extract lowercase alphabetic tokens, dropping any whose length is outside the limits."""
    pattern = with_boundaries(f"{LETTERS}{{{min_length},{max_length}}}+", LETTERS)
    return regexp_extract_all(lower(text), lit(pattern), 0)


def remove_accents(text: Text) -> Column:
    """Replace accented letters with their base letters and drop combining marks."""
    base_map = {}
    for char in map(chr, range(0xC0, 0x2000)):
        base, *marks = unicodedata.normalize("NFD", char)
        if marks and all(unicodedata.category(mark) == "Mn" for mark in marks):
            base_map[char] = base
    return regexp_replace(
        translate(text, "".join(base_map), "".join(base_map.values())), r"\p{Mn}", ""
    )


def unaccented_tokens(text: Text) -> Column:
    """Extract lowercase alphabetic tokens after removing accents."""
    return letter_tokens(remove_accents(lower(text)))


def contains_any(text: Text, substrings: Sequence[str]) -> Column:
    """Check whether the text contains any substring, ignoring case and word boundaries. Return false for null."""
    conditions = [lower(text).contains(substring.lower()) for substring in substrings]
    return coalesce(reduce(or_, conditions, lit(False)), lit(False))


def or_default(text: Text, default: str) -> Column:
    """Replace null text with `default`."""
    return coalesce(text, lit(default))


def join_comments(comments: Column | str) -> Column:
    """Trim and concatenate an array of comments in order, skipping nulls. Return '' if there are none."""
    return concat_ws(SEPARATOR, transform(comments, strip))


def topic_text(category: Text = "category", summary: Text = "summary") -> Column:
    """Build the text used to cluster a ticket and describe its topic."""
    return concat(
        or_default(category, "Unknown"), lit(SEPARATOR), or_default(summary, "")
    )


def classifier_text(
    category: Text = "category", description: Text = "description"
) -> Column:
    """Build the input text for the priority classifiers. Return null if either column is null."""
    return concat(lit("Category: "), category, lit(". Description: "), description)
