"""DuckDB reference queries for the expected output of the ingestion jobs."""

from ticketloom.plans.desk import AUTOMATIC_NOTICE
from ticketloom.plans.shared_sql import (
    decode_json_string,
    get_json_value,
    strict_json_or_null,
    trim_whitespace,
)

_NAN_AS_NULL = r"regexp_replace(payload, '([:,\[]\s*)NaN(\s*[,\]}])', '\1null\2', 'g')"

PARSED_EXPORT = f"""
WITH documents AS (SELECT record_id, {strict_json_or_null(_NAN_AS_NULL)} AS document FROM export_records),
objects AS (SELECT record_id, CASE WHEN json_type(document) = 'OBJECT' THEN document END AS record FROM documents),
members AS (
    SELECT record_id, record,
        {get_json_value("record", "'Description'")} AS description,
        {get_json_value("record", "'Custom field (Cause of issue)'")} AS cause,
        {get_json_value("record", "'Custom field (Request Category)'")} AS category,
        list_filter(json_keys(record), lambda key, place:
            contains(key, 'Comment') AND list_position(json_keys(record), key) = place) AS comment_keys,
        list_transform(comment_keys, lambda key: {get_json_value("record", "key")}) AS comments
    FROM objects)
SELECT record_id,
    CASE WHEN record IS NULL THEN 'malformed'
        WHEN {decode_json_string("description")} IS NULL THEN 'no_text'
        WHEN {trim_whitespace(decode_json_string("description"))} = '' THEN 'blank' ELSE 'ok' END AS status,
    {decode_json_string("description")} AS description,
    {decode_json_string("cause")} AS cause,
    {decode_json_string("category")} AS category,
    CASE WHEN record IS NOT NULL
        THEN coalesce(array_to_string([{trim_whitespace(decode_json_string("c"))} FOR c IN comments], ' | '), '') END AS comments
FROM members
"""

_NULL_VALUES = "('', 'None', 'nan', 'NaN', 'NA', 'N/A', 'NULL', 'null')"

SUMMARIES_READ_FROM_CSV = f"""
SELECT summary_id,
    CASE WHEN description NOT IN {_NULL_VALUES} THEN description END AS description,
    CASE WHEN summary NOT IN {_NULL_VALUES} THEN summary END AS summary
FROM summaries
"""

NULL_COUNTS = """
SELECT column_name, nulls, (SELECT count(*) FROM tickets) AS total
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM tickets) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
"""

INCOMPLETE_TICKETS = """
SELECT ticket_id, description, category,
    CASE WHEN description IS NOT NULL THEN 'category' WHEN category IS NOT NULL THEN 'description' ELSE 'both' END
        AS missing
FROM tickets WHERE description IS NULL OR category IS NULL
"""

CATEGORY_AND_CAUSE_COUNTS = """
SELECT 'category' AS field, category AS value, count(*) AS tickets FROM tickets WHERE value IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'cause', cause, count(*) FROM tickets WHERE cause IS NOT NULL GROUP BY 2
"""

DUPLICATE_DESCRIPTIONS = """
SELECT description, count(*) AS tickets, min(ticket_id) AS first_ticket_id,
    first(category ORDER BY ticket_id) AS first_category, count(*) / (SELECT count(*) FROM tickets) AS share
FROM tickets WHERE description IS NOT NULL GROUP BY description HAVING count(*) > 1
"""

AUTOMATIC_NOTICES = f"""
SELECT count(*) FILTER (description = '{AUTOMATIC_NOTICE}') AS tickets,
    avg((description IS NOT DISTINCT FROM '{AUTOMATIC_NOTICE}')::INT) AS share
FROM tickets
"""
