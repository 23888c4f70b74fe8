"""Text cleaning for emailed ticket descriptions and LLM-generated summaries."""

import re
from dataclasses import astuple, dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, regexp_replace, substring_index, trim, when

from ticketloom.functions.arrays import let
from ticketloom.functions.text import (
    WORD_CHARACTERS,
    Text,
    trim_and_lower,
    or_default,
    with_boundaries,
    strip,
)

PHONE_NUMBER = "[0-9]{3}-[0-9]{3}-[0-9]{4}"
NO_SUMMARY = "None"

# Prefixes that indicate a conversational model response instead of a summary.
CONVERSATIONAL_PREFIXES = ("of course", "sure", "i can", "here")

# Lowercased placeholder values that mean a stored summary is missing.
EMPTY_SUMMARIES = ("none", "nan", "")

# Matches an email header name at the start of a line.
_HEADER_LINE = r"(?Umd)^[^\S\n]*+(?:From|Sent|To|Subject)"


class _RegexRewrite(NamedTuple):
    """A regex replacement rule. Every match contains the literal `marker`; most texts lack it and skip the regex."""

    marker: str
    pattern: str
    replacement: str = ""


def _span_removal_rule(
    marker: str, start_pattern: str, rest_pattern: str, within_line: bool = False
) -> _RegexRewrite:
    """Build a rule that removes spans matching `start_pattern` followed by `rest_pattern`.

    If an opening delimiter is never closed, no later one can be. The remainder is then captured and restored in a
    single match, which avoids quadratic runtime on text with many unclosed delimiters.
    """
    flags = "(?d)" if within_line else "(?s)"
    return _RegexRewrite(
        marker, f"{flags}{start_pattern}{rest_pattern}|({start_pattern}.*)", "$1"
    )


# Applied in order: tags, macros, quoted text, embedded images, bracketed text, URLs and phone numbers.
_MARKUP_REWRITES = (
    _span_removal_rule("<", "<", "[^>]*>"),
    _span_removal_rule("{", r"\{", r"[^}]*\}"),
    _RegexRewrite('"', r'"[^"]*"'),
    _RegexRewrite("!", r'![^"]*!'),
    _span_removal_rule("[", r"\[", r"[^\]]*\]"),
    _RegexRewrite("", r"(?U)(?:https?://|www\.)\S+"),
    _RegexRewrite("-", with_boundaries(PHONE_NUMBER, WORD_CHARACTERS), "phone number"),
)


@dataclass(frozen=True)
class EmailSignature:
    """The support desk's own email signature, which appears in replies quoted in tickets."""

    staff_name: str
    staff_title: str
    organisation: str


def _apply_rewrites(text: Text, *rewrites: _RegexRewrite) -> Column:
    def apply_rewrite(acc: Text, rewrite: _RegexRewrite) -> Column:
        marker, pattern, replacement = rewrite
        if not marker:
            return regexp_replace(acc, pattern, replacement)
        return let(
            acc,
            lambda t: when(
                t.contains(marker), regexp_replace(t, pattern, replacement)
            ).otherwise(t),
        )

    return reduce(apply_rewrite, rewrites, text)


def collapse_white_space(text: Text) -> Column:
    """Collapse each run of whitespace to one space and trim the result. The regex skips single spaces."""
    return trim(regexp_replace(text, r"(?U)\s(?:\s+|(?<! ))", " "))


def strip_email_boilerplate(text: Text, signature: EmailSignature) -> Column:
    """Remove reply headers, the signature's name, phone and organisation, table pipes, bracketed notes and URLs."""
    name, title, organisation = map(re.escape, astuple(signature))
    rewrites = (
        _span_removal_rule(" wrote:", "On ", ".* wrote:", within_line=True),
        _RegexRewrite("", f"(?iu){name}(?:{title})?"),
        _span_removal_rule("*P", r"\*P", f".*?{PHONE_NUMBER}", within_line=True),
        _RegexRewrite(signature.organisation, rf"{organisation}[^\n]*"),
        _RegexRewrite("|", r"\|"),
        _span_removal_rule("[", r"\[", r".*?\]", within_line=True),
        _RegexRewrite("://", r"(?U)https?://\S+"),
    )
    return collapse_white_space(_apply_rewrites(text, *rewrites))


def _to_plain_words(text: Text) -> Column:
    return collapse_white_space(
        regexp_replace(_apply_rewrites(text, *_MARKUP_REWRITES), r"[^\w\s]+", "")
    )


def strip_markup(text: Text) -> Column:
    """Reduce text to ASCII words: drop header lines, markup and punctuation, and mask phone numbers.

    Headers are matched without a colon, so a line starting with 'Today' is also dropped; `clean_description` keeps it.
    """
    return _to_plain_words(regexp_replace(text, f"{_HEADER_LINE}.*", ""))


def clean_description(text: Text, signature: EmailSignature) -> Column:
    """Strip email boilerplate and markup. Headers require a colon and are removed first, while line breaks remain."""
    return _to_plain_words(
        strip_email_boilerplate(
            regexp_replace(text, f"{_HEADER_LINE}:.*", ""), signature
        )
    )


def _rejection_reason(response: Text) -> Column:
    """Return why a response is not a summary ('none' or 'chatty'), or null if it may contain one."""
    normalized = trim_and_lower(or_default(response, ""))
    is_conversational = normalized.rlike(f"^(?:{'|'.join(CONVERSATIONAL_PREFIXES)})")
    return when(normalized.isin("", "none"), "none").when(is_conversational, "chatty")


def _extract_summary(response: Text) -> Column:
    """Strip hallucinated extra tickets and echoed prompt labels from a response."""
    return strip(
        substring_index(substring_index(response, "Ticket:", 1), "Summary:", -1)
    )


def clean_summary(response: Text) -> Column:
    """Extract the summary (possibly '') from a raw model response, or 'None' if it is missing or conversational."""
    return when(
        _rejection_reason(response).isNull(), _extract_summary(response)
    ).otherwise(NO_SUMMARY)


def classify_summary(response: Text) -> Column:
    """Classify a response by its `clean_summary` outcome: 'none', 'chatty', 'emptied' or 'ok'."""
    return coalesce(
        _rejection_reason(response),
        when(_extract_summary(response) == "", "emptied").otherwise("ok"),
    )


def is_usable_summary(summary: Text) -> Column:
    """Return whether a stored summary is neither null, blank nor a placeholder."""
    return ~trim_and_lower(or_default(summary, "")).isin(*EMPTY_SUMMARIES)
