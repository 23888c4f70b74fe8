"""DuckDB reference queries for the expected output of the subtopic jobs when replaying recorded answers."""

from ticketloom.plans.shared_sql import (
    WHITESPACE_PATTERN,
    SUBTOPICS,
    cosine,
    filter_fields_by_source,
    take_first_words,
    decode_json_string,
    get_json_value,
    strict_json_or_null,
    trim_whitespace,
)
from ticketloom.plans.topics_sql import FIRST_TEXTS

MATCHED_SUBTOPICS = f"""
SELECT ticket_id, t.topic, coalesce(phrase, 'None') AS matched_subtopic,
    CASE WHEN phrase IS NOT NULL THEN {cosine("t.embedding", "s.embedding")} END AS similarity
FROM topic_tickets t LEFT JOIN ({SUBTOPICS}) s ON s.topic = CASE WHEN {trim_whitespace("summary")} <> '' THEN t.topic END
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY similarity DESC, position) = 1
"""

_SUBTOPIC_MEMBERS = f"""
SELECT t.*, if(matched_subtopic = 'None', 'unknown', matched_subtopic) AS subtopic
FROM topic_tickets t JOIN ({MATCHED_SUBTOPICS}) USING (ticket_id) WHERE t.topic IS NOT NULL
"""

SUBTOPIC_EXAMPLES = f"""
SELECT topic, subtopic, list(ticket_id ORDER BY rank) AS ticket_ids,
    string_agg('- Ticket Description: ' || {take_first_words("description", 100)} || chr(10)
        || 'Ticket Comment: ' || {take_first_words("comments", 100)}, chr(10) || chr(10) ORDER BY rank) AS examples
FROM (
    SELECT *, CASE WHEN NOT isnan(topic_probability) THEN topic_probability END AS certainty,
        row_number() OVER (PARTITION BY topic, subtopic ORDER BY certainty DESC NULLS LAST, ticket_id) AS rank
    FROM ({_SUBTOPIC_MEMBERS}))
WHERE rank <= 3 GROUP BY topic, subtopic
"""

PARSED_SUBTOPIC_REPLIES = f"""
WITH documents AS (
    SELECT DISTINCT prompt_id, attempt, topic, reply, {strict_json_or_null(trim_whitespace("reply"))} AS document
    FROM model_replies WHERE task = 'subtopics'),
listed AS (
    SELECT *, [{decode_json_string("item")} FOR item IN json_extract({get_json_value("document", "'subtopics'")}, '$[*]')] AS phrases
    FROM documents)
SELECT prompt_id, attempt, topic,
    CASE WHEN reply IS NULL THEN 'no_reply' WHEN document IS NULL THEN 'bad_json'
        WHEN 'id' IN json_keys(document) AND len(phrases) BETWEEN 1 AND 5 AND list_count(phrases) = len(phrases)
        THEN 'ok' ELSE 'bad_shape' END AS status,
    CASE WHEN status = 'ok' THEN phrases END AS subtopics
FROM listed
"""

PARSED_FIELD_REPLIES = rf"""
WITH spans AS (
    SELECT DISTINCT prompt_id, attempt,
        regexp_replace(nullif(regexp_extract(reply, '(?s)\{{.*\}}'), ''), '"{WHITESPACE_PATTERN}*"', '", "', 'g') AS span
    FROM model_replies WHERE task = 'fields'),
documents AS (SELECT *, {strict_json_or_null("span")} AS document FROM spans),
objects AS (
    SELECT *, if('fields' IN json_keys(document), {get_json_value("document", "'fields'")}, '{{}}') AS object FROM documents),
listed AS (
    SELECT *, list_filter(json_keys(object), lambda key, place: list_position(json_keys(object), key) = place) AS names,
        [{{'field_name': name, 'supplied_by': {decode_json_string(get_json_value("object", "name"))}}} FOR name IN names] AS fields
    FROM objects)
SELECT prompt_id, attempt,
    CASE WHEN span IS NULL THEN 'no_json' WHEN document IS NULL THEN 'bad_json'
        WHEN json_type(object) = 'OBJECT'
            AND len({filter_fields_by_source("fields", "user")}) + len({filter_fields_by_source("fields", "system")}) = len(fields)
        THEN 'ok' ELSE 'bad_shape' END AS status,
    CASE WHEN status = 'ok' THEN {filter_fields_by_source("fields", "user")} END AS user_fields,
    CASE WHEN status = 'ok' THEN {filter_fields_by_source("fields", "system")} END AS system_fields
FROM listed
"""


def _select_first_valid_attempt(parsed_query: str, *extra_keys: str) -> str:
    """Build a query that selects the first valid logged attempt for each combination of prompt and `extra_keys`."""
    keys = ", ".join(["prompt_id", *extra_keys])
    return f"""
    SELECT * FROM ({parsed_query}) NATURAL JOIN (SELECT DISTINCT attempt, {keys} FROM model_replies)
    WHERE status = 'ok' AND attempt BETWEEN 1 AND 3 QUALIFY attempt = min(attempt) OVER (PARTITION BY {keys})"""


NAMED_SUBTOPICS = f"""
SELECT topic, array_to_string([chr(10) || '- ' || {trim_whitespace("doc")} FOR doc IN docs], '') AS digest,
    coalesce(subtopics, []) AS subtopics, coalesce(attempt, 3) AS attempts
FROM ({FIRST_TEXTS})
LEFT JOIN (SELECT topic, min(prompt_id) AS prompt_id FROM model_replies WHERE task = 'subtopics' GROUP BY 1)
    USING (topic)
LEFT JOIN ({_select_first_valid_attempt(PARSED_SUBTOPIC_REPLIES, "topic")}) USING (prompt_id, topic)
"""

DERIVED_FIELDS = f"""
SELECT topic, subtopic, tickets, coalesce(user_fields, []) AS user_fields, coalesce(system_fields, []) AS system_fields,
    coalesce(attempt, 3) AS attempts
FROM (SELECT topic, subtopic, count(*) AS tickets FROM ({_SUBTOPIC_MEMBERS}) GROUP BY 1, 2)
LEFT JOIN (SELECT topic, subtopic, min(prompt_id) AS prompt_id FROM model_replies WHERE task = 'fields' GROUP BY 1, 2)
    USING (topic, subtopic)
LEFT JOIN ({_select_first_valid_attempt(PARSED_FIELD_REPLIES, "topic", "subtopic")}) USING (prompt_id, topic, subtopic)
"""

RETRIED_ANSWERS = f"""
WITH valid AS (
    SELECT prompt_id, 'subtopics' AS task, attempt AS good FROM ({_select_first_valid_attempt(PARSED_SUBTOPIC_REPLIES)})
    UNION ALL
    SELECT prompt_id, 'fields', attempt FROM ({_select_first_valid_attempt(PARSED_FIELD_REPLIES)}))
SELECT prompt_id, task, coalesce(good, 3) AS attempts,
    coalesce(max(reply) FILTER (attempt = good), if(task = 'fields', '{{}}', '[]')) AS answer,
    CASE WHEN good IS NULL THEN if(count(reply) FILTER (attempt = 3) > 0, 'invalid', 'call_failed') END AS error
FROM model_replies LEFT JOIN valid USING (prompt_id, task)
WHERE task IN ('subtopics', 'fields') GROUP BY prompt_id, task, good
"""
