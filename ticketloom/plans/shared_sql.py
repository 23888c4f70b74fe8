"""DuckDB SQL fragments shared by several jobs. Each table is expected as a view of the same name."""

WHITESPACE_PATTERN = r"[\s\v\x{85}\pZ]"
NON_WHITESPACE_PATTERN = r"[^\s\v\x{85}\pZ]"
TOPIC_TEXT = "coalesce(category, 'Unknown') || ' | ' || coalesce(summary, '')"
CLASSIFIER_TEXT = "'Category: ' || category || '. Description: ' || description"
STOP_WORDS = "SELECT token FROM lexicon WHERE is_stop"


def trim_whitespace(text: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def words(text: str, min_length: int = 1) -> str:
    """Return SQL that extracts lowercase tokens made of letters, digits and underscores."""
    return rf"regexp_extract_all(lower({text}), '[\pL\pN_]{{{min_length},}}')"


def extract_letter_tokens(text: str) -> str:
    """Return SQL that extracts lowercase alphabetic tokens of 2 to 15 letters."""
    return rf"list_filter(regexp_extract_all(lower({text}), '\pL+'), lambda run: length(run) BETWEEN 2 AND 15)"


def take_first_words(text: str, count: int) -> str:
    """Return SQL that joins the first `count` words with single spaces."""
    return f"coalesce(array_to_string(regexp_extract_all({text}, '{NON_WHITESPACE_PATTERN}+')[:{count}], ' '), '')"


def cosine(left: str, right: str) -> str:
    """Return SQL for double-precision cosine similarity, which is 0 if either vector is null or zero."""
    a, b = f"{left}::DOUBLE[]", f"{right}::DOUBLE[]"
    norm_product = (
        f"sqrt(list_dot_product({a}, {a})) * sqrt(list_dot_product({b}, {b}))"
    )
    return f"coalesce(list_dot_product({a}, {b}) / nullif({norm_product}, 0), 0)"


def strict_json_or_null(text: str) -> str:
    """Return SQL that yields the text if it is standard JSON, otherwise null.

    DuckDB's own validation accepts trailing commas, NaN and infinity.
    """
    outside_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g')"""
    is_nonstandard = rf"regexp_matches({outside_strings}, '(?i),\s*[\]}}]|nan|inf')"
    return f"CASE WHEN json_valid({text}) AND NOT {is_nonstandard} THEN {text} END"


def get_json_value(document: str, key: str) -> str:
    """Return SQL that looks up a key in a JSON object, using the last value if the key is duplicated."""
    entries = f"list_zip(json_keys({document}), json_extract({document}, '$.*'))"
    return f"list_filter({entries}, lambda entry: entry[1] = {key})[-1][2]"


def decode_json_string(value: str) -> str:
    """Return SQL that decodes a JSON string, yielding null for any other JSON type."""
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({value}, '$') END"


def build_scoring_query(
    table: str, text_column: str, profile: str, medium_threshold: int
) -> str:
    """Build a query that adds score and priority columns to a table using the given profile's rules."""
    return f"""
    SELECT *, (keyword_score + topic_score)::DOUBLE AS hybrid_score,
        CASE WHEN hybrid_score >= 3 THEN 'High' WHEN hybrid_score >= {medium_threshold} THEN 'Medium' ELSE 'Low' END
            AS priority
    FROM (
        SELECT t.*,
            (SELECT coalesce(sum(points), 0) FROM unnest({words(f"t.{text_column}")}) w(word)
             JOIN priority_rules ON keyword = word AND profile = '{profile}')::BIGINT AS keyword_score,
            (SELECT coalesce(sum(points), 0) FROM priority_rules r
             WHERE r.topic = t.topic AND profile = '{profile}')::BIGINT AS topic_score
        FROM {table} t)"""


def filter_fields_by_source(fields: str, source: str) -> str:
    """Return SQL that lists the names of the required fields supplied by `source` (user or system)."""
    return f"[f.field_name FOR f IN {fields} IF f.supplied_by = '{source}']"


SCORED_TICKETS = build_scoring_query("topic_tickets", "description", "batch", 1)

SUBTOPICS = """
SELECT topic, (place - 1)::INT AS position, entry.phrase, entry.embedding
FROM (SELECT * FROM subtopic_catalog QUALIFY entry_no = max(entry_no) OVER (PARTITION BY topic)),
    unnest(subtopics) WITH ORDINALITY listed(entry, place)
WHERE entry.phrase IS NOT NULL
"""

SUBTOPICS_WITH_SCHEMAS = f"""
SELECT s.*, entry_no IS NOT NULL AS has_schema,
    coalesce({filter_fields_by_source("required_fields", "user")}, []) AS user_fields,
    coalesce({filter_fields_by_source("required_fields", "system")}, []) AS system_fields
FROM ({SUBTOPICS}) s
LEFT JOIN field_schemas c ON c.topic = s.topic AND lower({trim_whitespace("subtopic")}) = lower({trim_whitespace("phrase")})
QUALIFY row_number() OVER (PARTITION BY s.topic, position ORDER BY entry_no) = 1
"""
