"""DuckDB reference queries for the expected output of the chat jobs when replaying logged replies."""

from ticketloom.plans.shared_sql import (
    SUBTOPICS_WITH_SCHEMAS,
    cosine,
    decode_json_string,
    get_json_value,
    build_scoring_query,
    strict_json_or_null,
    trim_whitespace,
)
from ticketloom.plans.topics_sql import TOPIC_CENTROIDS

REQUESTS = "SELECT DISTINCT ON (request_id) * FROM chat_requests"
MESSAGES = f"{REQUESTS} WHERE {trim_whitespace('message')} <> ''"

ASSIGNED_TOPICS = f"""
SELECT request_id, topic, {cosine("embedding", "centre")} AS confidence
FROM ({MESSAGES}) LEFT JOIN ({TOPIC_CENTROIDS}) ON true
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY confidence DESC, topic) = 1
"""

_CANDIDATES = f"""
SELECT request_id, topic, phrase, has_schema, user_fields, {cosine("m.embedding", "s.embedding")} AS similarity,
    row_number() OVER (PARTITION BY request_id ORDER BY similarity DESC, position)::INT AS rank
FROM ({ASSIGNED_TOPICS}) JOIN ({MESSAGES}) m USING (request_id) JOIN ({SUBTOPICS_WITH_SCHEMAS}) s USING (topic)
"""

RANKED_SUBTOPICS = f"SELECT request_id, rank, topic, phrase AS subtopic, similarity FROM ({_CANDIDATES})"

ROUTED_MESSAGES = f"""
WITH choices AS (
    SELECT request_id, max(similarity) AS best, arg_min(phrase, rank) FILTER (has_schema) AS phrase,
        arg_min(user_fields, rank) FILTER (has_schema) AS fields
    FROM ({_CANDIDATES}) GROUP BY request_id)
SELECT request_id, topic, confidence,
    CASE WHEN confidence < 0.1 THEN 'unknown_topic' WHEN best < 0.3 THEN 'unknown_subtopic' ELSE 'routed' END
        AS outcome,
    CASE WHEN outcome = 'routed' THEN coalesce(phrase, 'N/A') END AS subtopic,
    CASE WHEN outcome = 'routed' THEN coalesce(fields, []) END AS user_fields
FROM ({ASSIGNED_TOPICS}) LEFT JOIN choices USING (request_id)
"""

PARSED_CHAT_REPLIES = rf"""
WITH spans AS (SELECT request_id, nullif(regexp_extract(reply, '\{{[^}}]*\}}'), '') AS span FROM ({REQUESTS})),
documents AS (SELECT *, {strict_json_or_null("span")} AS document FROM spans)
SELECT request_id,
    CASE WHEN span IS NULL THEN 'no_json' WHEN document IS NULL THEN 'bad_json'
        WHEN ({get_json_value("document", "'solved'")})::VARCHAR = 'true' THEN 'solved' ELSE 'open' END AS outcome,
    {decode_json_string(get_json_value("document", "'response'"))} AS response
FROM documents
"""

SESSION_KEYS = f"""
SELECT request_id, coalesce(sha256(lower({trim_whitespace("opening")})), 'session_default') AS session_key,
    count(DISTINCT conv_id) OVER (PARTITION BY session_key) AS conversations
FROM (
    SELECT *, [line.message FOR line IN history IF lower(line.speaker) = 'user'] AS said,
        if(len(said) > 0, said[1], message) AS opening
    FROM ({REQUESTS}))
"""

CUMULATIVE_TRANSCRIPTS = """
SELECT conv_id, turn, count(*) OVER so_far::INT AS turns,
    string_agg(role || ': ' || text, chr(10)) OVER so_far AS transcript
FROM (
    SELECT DISTINCT ON (conv_id, turn) * FROM conversations
    WHERE turn IS NOT NULL AND role IS NOT NULL AND text IS NOT NULL ORDER BY role, text)
WINDOW so_far AS (PARTITION BY conv_id ORDER BY turn)
QUALIFY lower(role) = 'user'
"""

DRAFTED_REPLIES = f"""
SELECT request_id, user_fields,
    array_to_string([line.speaker || ': ' || line.message FOR line IN lines] || ['User: ' || message], chr(10))
        AS transcript,
    user_turns > len(user_fields) AS solved,
    if(solved, 'Thank you, that is all we need.', 'Could you tell me the ' || user_fields[user_turns] || '?')
        AS response
FROM (
    SELECT *, coalesce([line FOR line IN history IF line.speaker NOTNULL AND line.message NOTNULL], []) AS lines,
        1 + len([1 FOR line IN lines IF lower(line.speaker) = 'user']) AS user_turns
    FROM ({MESSAGES}))
JOIN ({ROUTED_MESSAGES}) USING (request_id) WHERE outcome = 'routed'
"""

_DEDUPLICATED_MESSAGES = (
    f"SELECT DISTINCT ON (conv_id, turn) * FROM ({MESSAGES}) ORDER BY request_id"
)

COLLECTED_FIELDS = rf"""
WITH patterns(field, pattern) AS (
    VALUES ('Order Code', '(WB\d{{7}})'), ('Site Code', '(ST-\d{{4}})'), ('Wanted Date', '(\d{{4}}-\d\d-\d\d)'),
        ('Callback Phone', '(\d{{3}}-\d{{3}}-\d{{4}})'), ('Case Count', '(\d+) cases')),
turns AS (
    SELECT conv_id, turn, message,
        first_value(user_fields IGNORE NULLS) OVER (PARTITION BY conv_id ORDER BY turn) AS required
    FROM ({_DEDUPLICATED_MESSAGES}) JOIN ({ROUTED_MESSAGES}) USING (request_id)),
wanted AS (
    SELECT w.*, (
        SELECT arg_max(regexp_extract(message, pattern, 1), t.turn) FROM turns t
        WHERE t.conv_id = w.conv_id AND t.turn <= w.turn AND regexp_matches(message, pattern)) AS value
    FROM (SELECT conv_id, turn, unnest(required) AS field, generate_subscripts(required, 1) AS place FROM turns) w
    LEFT JOIN patterns USING (field))
SELECT conv_id, turn, coalesce(list(field || '=' || value ORDER BY place) FILTER (value IS NOT NULL), []) AS found,
    coalesce(list(field ORDER BY place) FILTER (value IS NULL AND field IS NOT NULL), []) AS missing,
    count(field) = count(value) AS complete
FROM turns LEFT JOIN wanted USING (conv_id, turn) WHERE required IS NOT NULL GROUP BY conv_id, turn
"""


def build_triage_query(requests_query: str, session_col: str = "conv_id") -> str:
    """Build the triage query for requests whose turns are unique within each session.

    Logged replies are known in advance, so the session state can be computed with window functions. A solved reply
    resets the route, and the first routed message after it sets the route until the next solved reply.
    """
    return f"""
    WITH turns AS (
        SELECT request_id, {session_col}, turn, message, reply.outcome AS said, response,
            CASE WHEN routed.outcome = 'routed' THEN struct_pack(topic, subtopic, turn) END AS offered,
            count(*) FILTER (said = 'solved') OVER (
                PARTITION BY {session_col} ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stretch
        FROM ({requests_query}) JOIN ({ROUTED_MESSAGES}) routed USING (request_id)
        JOIN ({PARSED_CHAT_REPLIES}) reply USING (request_id)),
    routes AS (
        SELECT *, first_value(offered IGNORE NULLS) OVER (PARTITION BY {session_col}, stretch ORDER BY turn) AS route
        FROM turns),
    decided AS (
        SELECT request_id, conv_id, turn, message, if(route IS NULL, 'escalated', said) AS outcome, route.topic,
            route.subtopic, coalesce(route.turn < turn, false) AS reused, if(route IS NULL, NULL, response) AS response
        FROM routes)
    SELECT request_id, conv_id, turn, outcome, topic, subtopic, reused, response,
        CASE WHEN outcome IN ('open', 'solved') THEN priority END AS priority
    FROM ({build_scoring_query("decided", "message", "serving", 2)})"""


TRIAGED_TURNS = (
    f"SELECT * EXCLUDE (request_id) FROM ({build_triage_query(_DEDUPLICATED_MESSAGES)})"
)

CASE_OUTCOMES = f"""
WITH numbered AS (
    SELECT *, count(*) FILTER (NOT reused) OVER (PARTITION BY conv_id ORDER BY turn) AS case_no
    FROM ({TRIAGED_TURNS}) WHERE outcome <> 'escalated'),
cases AS (
    SELECT conv_id, case_no, topic, subtopic, count(*) AS turns, bool_or(outcome = 'solved') AS closed,
        bool_or(outcome = 'solved' AND priority = 'High') AS high,
        count(*) FILTER (outcome IN ('no_json', 'bad_json')) AS failures
    FROM numbered GROUP BY ALL)
SELECT topic, subtopic, count(*) AS cases, count(*) FILTER (closed) AS solved, count(*) FILTER (high) AS solved_high,
    sum(failures)::BIGINT AS failed_replies, avg(turns) FILTER (closed) AS mean_turns
FROM cases GROUP BY topic, subtopic
"""

_LEAVE_ONE_OUT_PREDICTIONS = f"""
WITH labelled AS (SELECT ticket_id, topic, embedding FROM topic_tickets WHERE topic NOT NULL AND embedding NOT NULL),
sums AS (
    SELECT topic AS candidate, max(tickets) AS tickets, list(total ORDER BY place) AS totals
    FROM (
        SELECT topic, place, sum(x::DOUBLE) AS total, count(*) AS tickets
        FROM labelled, unnest(embedding) WITH ORDINALITY numbers(x, place) WHERE topic >= 0 GROUP BY ALL)
    GROUP BY topic),
offers AS (
    SELECT *, [totals[i] - if(topic = candidate, embedding[i], 0) FOR i IN range(1, len(totals) + 1)] AS others
    FROM labelled LEFT JOIN sums ON topic <> candidate OR tickets > 1)
SELECT topic, candidate, {cosine("embedding", "others")} AS confidence FROM offers
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY confidence DESC, candidate) = 1
"""

LEAVE_ONE_OUT_ROUTING = f"""
WITH tested AS ({_LEAVE_ONE_OUT_PREDICTIONS}),
judged AS (
    SELECT *, confidence >= percent / 100 AS routed FROM range(5, 100, 5) limits(percent) LEFT JOIN tested ON true)
SELECT percent::INT AS threshold_pct,
    count(*) FILTER (routed AND topic = candidate) AS routed_right,
    count(*) FILTER (routed AND topic >= 0 AND topic <> candidate) AS routed_wrong,
    count(*) FILTER (NOT routed AND topic >= 0) AS known_escalated,
    count(*) FILTER (routed AND topic < 0) AS outliers_routed,
    count(*) FILTER (NOT routed AND topic < 0) AS outliers_escalated,
    routed_right / nullif(count(*) FILTER (routed), 0) AS precision
FROM judged GROUP BY percent
"""

# Isotonic regression by the max-min formula: the fitted value at level i is the maximum over start <= i of the
# minimum over end >= i of the mean accuracy on [start, end].
CALIBRATED_REQUESTS = f"""
WITH levels AS (
    SELECT round(confidence, 3) AS level, count(*) FILTER (topic = candidate) AS hits, count(*) AS tickets
    FROM ({_LEAVE_ONE_OUT_PREDICTIONS}) GROUP BY ALL),
spans AS (
    SELECT low.level AS start, high.level, sum(high.hits) OVER so_far / sum(high.tickets) OVER so_far AS mean
    FROM levels low JOIN levels high ON low.level <= high.level
    WINDOW so_far AS (PARTITION BY low.level ORDER BY high.level)),
curve AS (
    SELECT level, max(lowest) AS value
    FROM (SELECT level, min(mean) OVER (PARTITION BY start ORDER BY level DESC) AS lowest FROM spans) GROUP BY level)
SELECT request_id, topic, confidence, coalesce(value, 0) AS probability,
    round(probability, 9) < 0.1 AS escalated, round(probability, 9) < 0.25 AS outlier,
    (SELECT min(level) FROM curve WHERE round(value, 9) >= 0.1) AS min_confidence
FROM ({ASSIGNED_TOPICS}) ASOF LEFT JOIN curve ON round(confidence, 3) >= level
"""

POOL_NEIGHBOURS = f"""
WITH pool AS (
    SELECT request_id, embedding FROM ({MESSAGES}) JOIN ({ASSIGNED_TOPICS}) USING (request_id)
    WHERE coalesce(len(history), 0) = 0 AND confidence < 0.25)
SELECT a.request_id,
    count(*) FILTER (a.request_id <> b.request_id AND {cosine("a.embedding", "b.embedding")} >= 0.6) AS neighbours
FROM pool a, pool b GROUP BY ALL
"""
