"""DuckDB reference queries for the expected output of the streaming jobs after all input is processed."""

from ticketloom.plans.chat_sql import (
    ASSIGNED_TOPICS,
    MESSAGES,
    PARSED_CHAT_REPLIES,
    REQUESTS,
    build_triage_query,
)
from ticketloom.plans.shared_sql import SCORED_TICKETS
from ticketloom.plans.summaries_sql import QUALIFYING_TICKETS

DAILY_PRIORITY_VOLUME = f"""
SELECT created::DATE AS day, priority, count(*) AS tickets, max(hybrid_score)::BIGINT AS top_score
FROM ({SCORED_TICKETS}) WHERE created IS NOT NULL GROUP BY 1, 2
"""

DEDUPLICATED_TICKETS = f"""
SELECT text AS description, summary, min(ticket_id) AS ticket_id, arg_min(cause, ticket_id) AS cause,
    arg_min(category, ticket_id) AS category, count(*) AS tickets, max(created) AS last_created
FROM ({QUALIFYING_TICKETS}) GROUP BY text, summary
"""

OUTLIER_POOL = f"""
SELECT request_id, conv_id, message, topic, confidence FROM ({MESSAGES}) JOIN ({ASSIGNED_TOPICS}) USING (request_id)
WHERE coalesce(len(history), 0) = 0 AND confidence < 0.25
"""

IDLE_REQUESTS = f"""
SELECT request_id, conv_id, turn, sent_at + INTERVAL 30 MINUTE AS expired_at, next_sent IS NOT NULL AS resumed
FROM (SELECT *, lead(sent_at) OVER (PARTITION BY conv_id ORDER BY sent_at, request_id) AS next_sent FROM ({REQUESTS}))
JOIN ({PARSED_CHAT_REPLIES}) USING (request_id)
WHERE outcome <> 'solved' AND coalesce(next_sent, (SELECT max(sent_at) FROM chat_requests)) > expired_at
"""

_PRECEDING_ROWS_WINDOW = (
    "ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)


def _build_streaming_triage_query(new_session_condition: str) -> str:
    sessionized = f"""
    SELECT *, coalesce(turn <= max(turn) OVER (PARTITION BY conv_id, visit {_PRECEDING_ROWS_WINDOW}), false) AS late
    FROM (
        SELECT *, count(*) FILTER (is_fresh) OVER (PARTITION BY conv_id ORDER BY request_id) AS visit
        FROM (SELECT *, {new_session_condition} AS is_fresh FROM ({MESSAGES})))"""
    return f"""
    SELECT * EXCLUDE (response) FROM ({build_triage_query(f"SELECT * FROM ({sessionized}) WHERE NOT late", "conv_id, visit")})
    UNION ALL BY NAME
    SELECT request_id, conv_id, turn, 'late' AS outcome FROM ({sessionized}) WHERE late"""


TRIAGED_ARRIVALS = _build_streaming_triage_query("false")

TRIAGED_WITH_EXPIRY = _build_streaming_triage_query(
    f"sent_at > max(sent_at) OVER (PARTITION BY conv_id {_PRECEDING_ROWS_WINDOW}) + INTERVAL 30 MINUTE"
)
