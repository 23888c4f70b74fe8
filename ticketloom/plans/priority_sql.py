"""DuckDB reference queries for the expected output of the priority jobs."""

from ticketloom.plans.shared_sql import SCORED_TICKETS, build_scoring_query, words

TICKET_SCORES = f"SELECT ticket_id, keyword_score, topic_score, hybrid_score, priority FROM ({SCORED_TICKETS})"

MONTHLY_PRIORITY_VOLUME = f"""
SELECT date_trunc('month', created)::DATE AS month_start, priority, count(*) AS tickets
FROM ({SCORED_TICKETS}) WHERE created IS NOT NULL GROUP BY 1, 2
"""

PRIORITY_DISTRIBUTION = f"""
SELECT priority, count(*) AS tickets, count(*) / (SELECT count(*) FROM topic_tickets) AS share
FROM ({SCORED_TICKETS}) GROUP BY priority
"""

_PRIORITY_COUNT_COLUMNS = """count(*) FILTER (priority = 'Low') AS low, count(*) FILTER (priority = 'Medium') AS medium,
    count(*) FILTER (priority = 'High') AS high"""

CATEGORIES_BY_PRIORITY = f"SELECT category, {_PRIORITY_COUNT_COLUMNS} FROM ({SCORED_TICKETS}) WHERE category NOTNULL GROUP BY 1"

KEYWORDS_BY_PRIORITY = f"""
SELECT keyword, {_PRIORITY_COUNT_COLUMNS}
FROM (SELECT DISTINCT keyword FROM priority_rules WHERE profile = 'batch' AND keyword IS NOT NULL)
LEFT JOIN (SELECT priority, unnest({words("description")}) AS keyword FROM ({SCORED_TICKETS})) USING (keyword)
GROUP BY keyword
"""

MEDIUM_QUEUE = f"""
SELECT (row_number() OVER (ORDER BY ticket_id) - 1)::INT AS position, ticket_id, description, category, hybrid_score
FROM ({SCORED_TICKETS}) WHERE priority = 'Medium' ORDER BY ticket_id LIMIT 100
"""

LOW_TICKETS_WITH_HIDDEN_KEYWORD = f"""
SELECT ticket_id, topic, description FROM ({SCORED_TICKETS})
WHERE priority = 'Low' AND contains(lower(description), 'add')
"""

PROFILE_PRIORITY_COMPARISON = f"""
SELECT b.topic, b.priority AS batch_priority, s.priority AS serving_priority, count(*) AS tickets
FROM ({SCORED_TICKETS}) b JOIN ({build_scoring_query("topic_tickets", "description", "serving", 2)}) s USING (ticket_id)
GROUP BY ALL
"""

FINETUNE_PAIRS = f"""
SELECT ticket_id,
    concat_ws(chr(10), 'Rate this ticket Low, Medium or High.', 'Description: "' || description || '"',
        'Request Category: "' || coalesce(category, 'None') || '"', 'Priority:') AS prompt,
    ' ' || priority AS completion
FROM ({SCORED_TICKETS}) WHERE description IS NOT NULL
"""

RULE_BASED_RATINGS = """
SELECT ticket_id, coalesce(nullif(category, ''), 'None') AS shown_category,
    CASE WHEN contains(lower(description), 'urgent') THEN 'High' WHEN shown_category = 'None' THEN 'Unsure'
        WHEN contains(description, '?') THEN 'Medium' ELSE 'Low' END AS answer,
    answer <> 'Unsure' AS valid
FROM tickets WHERE description IS NOT NULL
"""
