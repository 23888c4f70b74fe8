"""Parsing and validation of LLM replies.

Each `read_*` function validates a single reply, so a task can decide immediately whether to retry. The matching
`parse_*` function applies the same rules to a column.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    from_json,
    lit,
    nullif,
    regexp_extract,
    schema_of_variant,
    struct,
    to_json,
    when,
)

from ticketloom.functions.arrays import let
from ticketloom.functions.strict_json import (
    INVALID,
    sanitize_string,
    load_strict,
    parse_to_struct,
)
from ticketloom.functions.text import WHITE_SPACE, Text

MAX_SUBTOPICS = 5
FIELD_PROVIDERS = ("user", "system")

# Corrupt record column. It cannot collide with a JSON key because the parsed span ends at the first closing brace.
_UNPARSED = "}unparsed"


def read_subtopic_reply(reply: str | None) -> tuple[str, list[str] | None]:
    """Return (status, subtopics) for a reply, which must be one JSON object with an id and one to five subtopics."""
    if reply is None:
        return "no_reply", None
    parsed = load_strict(reply.strip(WHITE_SPACE))
    if parsed is INVALID:
        return "bad_json", None
    raw_subtopics = (
        parsed.get("subtopics") if isinstance(parsed, dict) and "id" in parsed else None
    )
    subtopics = (
        [sanitize_string(subtopic) for subtopic in raw_subtopics]
        if isinstance(raw_subtopics, list)
        else []
    )
    if 1 <= len(subtopics) <= MAX_SUBTOPICS and None not in subtopics:
        return "ok", subtopics
    return "bad_shape", None


def parse_subtopic_reply(reply: Text) -> Column:
    """Parse a reply into a struct of `status` ('ok', 'no_reply', 'bad_json' or 'bad_shape') and `subtopics`."""
    return parse_to_struct(
        read_subtopic_reply, "status string, subtopics array<string>", reply
    )


def read_field_reply(reply: str | None) -> tuple[str, list[tuple[str, str]] | None]:
    """Return the status and (name, provider) pairs from a reply's outermost braces, repairing missing commas."""
    _, open_brace, rest = (reply or "").partition("{")
    body, close_brace, _ = rest.rpartition("}")
    if not close_brace:
        return "no_json", None
    parsed = load_strict(re.sub(r'"\s*"', '", "', open_brace + body + close_brace))
    if parsed is INVALID:
        return "bad_json", None
    fields = parsed.get("fields", {})
    if isinstance(fields, dict) and all(
        provider in FIELD_PROVIDERS for provider in fields.values()
    ):
        return "ok", [
            (sanitize_string(name), provider) for name, provider in fields.items()
        ]
    return "bad_shape", None


def parse_field_reply(reply: Text) -> Column:
    """Parse a reply into a struct of `status` ('ok', 'no_json', 'bad_json' or 'bad_shape') and `required_fields`."""
    schema = "status string, required_fields array<struct<field_name: string, supplied_by: string>>"
    return parse_to_struct(read_field_reply, schema, reply)


def get_fields_by_provider(required_fields: Column | str, provider: str) -> Column:
    """Return the names of the required fields supplied by `provider`, preserving order."""
    return F.filter(required_fields, lambda field: field["supplied_by"] == provider)[
        "field_name"
    ]


def read_chat_reply(reply: str | None) -> tuple[str, str | None]:
    """Return (outcome, response) from a reply's first pair of braces. Only a JSON `true` marks the case solved."""
    _, open_brace, rest = (reply or "").partition("{")
    body, close_brace, _ = rest.partition("}")
    if not close_brace:
        return "no_json", None
    parsed = load_strict(open_brace + body + close_brace)
    if parsed is INVALID:
        return "bad_json", None
    return "solved" if parsed.get("solved") is True else "open", sanitize_string(
        parsed.get("response")
    )


def parse_chat_reply(reply: Text) -> Column:
    """Parse a reply into a struct of `outcome` ('solved', 'open', 'no_json' or 'bad_json') and `response`.

    Spark's parser is strict enough here: the extracted span has no trailing text, and variants preserve value types.
    """

    def build_result(parsed: Column) -> Column:
        outcome = (
            when(parsed.isNull(), "no_json")
            .when(parsed[_UNPARSED].isNotNull(), "bad_json")
            .when(to_json(parsed["solved"]) == "true", "solved")
            .otherwise("open")
        )
        response = when(
            schema_of_variant(parsed["response"]) == "STRING",
            parsed["response"].cast("string"),
        )
        return struct(outcome.alias("outcome"), response.alias("response"))

    # Anchor the regex so that a reply with many opening braces is scanned only once.
    json_span = nullif(regexp_extract(reply, r"\A[^{]*+(\{[^}]*+\})", 1), lit(""))
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": _UNPARSED,
    }
    return let(
        from_json(
            json_span,
            f"solved variant, response variant, `{_UNPARSED}` string",
            options,
        ),
        build_result,
    )
