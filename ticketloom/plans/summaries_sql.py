"""DuckDB reference queries for the expected output of the summary jobs with their baseline models."""

from ticketloom.plans.shared_sql import (
    NON_WHITESPACE_PATTERN,
    WHITESPACE_PATTERN,
    take_first_words,
    trim_whitespace,
)

_HAS_CHAT_PREAMBLE = "regexp_matches(lower(answer), '^(of course|sure|i can|here)')"
_EXTRACTED_SUMMARY = trim_whitespace(
    "string_split(string_split(answer, 'Ticket:')[1], 'Summary:')[-1]"
)

TICKET_SUMMARIES = f"""
WITH answers AS (
    SELECT ticket_id, description, {trim_whitespace("description")} AS text,
        coalesce(nullif(regexp_extract(text, '(?s)^(.*?[.?!]){WHITESPACE_PATTERN}', 1), ''), text) AS answer
    FROM tickets WHERE text <> '')
SELECT ticket_id, description,
    CASE WHEN lower(answer) = 'none' OR {_HAS_CHAT_PREAMBLE} THEN 'None' ELSE {_EXTRACTED_SUMMARY} END AS summary
FROM answers WHERE summary <> ''
"""

# Each recursive step summarizes one chunk. Once the text is consumed, multiple chunk summaries are concatenated
# as the input for the next round.
THREAD_SUMMARIES = f"""
WITH RECURSIVE steps(ticket_id, rest, answers, part_answers, rounds) AS (
    SELECT ticket_id, {trim_whitespace("description")} AS text, []::VARCHAR[], NULL::VARCHAR[], 1 FROM tickets WHERE text <> ''
    UNION ALL
    SELECT ticket_id, if(goes_on, array_to_string(so_far, chr(10)), nullif(behind, '')), if(goes_on, [], so_far),
        coalesce(part_answers, if(behind = '', so_far, NULL)), rounds + goes_on::INT
    FROM (
        SELECT *, rest[length(part) + 1:] AS behind, behind = '' AND len(answers) > 0 AS goes_on,
            list_append(answers, left(coalesce(array_to_string(list_select(words, list_sort(
                list_grade_up([(-length(word), place) FOR word, place IN words])[:3])), ' '), ''), 80)) AS so_far
        FROM (
            SELECT *, left(rest, 1000) AS room,
                if(room = rest, rest, coalesce(nullif(regexp_extract(room, '(?s).*{WHITESPACE_PATTERN}'), ''), room)) AS part,
                regexp_extract_all(part, '{NON_WHITESPACE_PATTERN}+') AS words
            FROM steps WHERE rest IS NOT NULL)))
SELECT ticket_id, part_answers, rounds,
    CASE WHEN lower(answer) IN ('', 'none') OR {_HAS_CHAT_PREAMBLE} THEN 'None' ELSE {_EXTRACTED_SUMMARY} END AS summary
FROM (SELECT *, {trim_whitespace("answers[1]")} AS answer FROM steps WHERE rest IS NULL)
"""

CLEANED_SUMMARIES = f"""
SELECT summary_id,
    CASE WHEN lower(answer) IN ('', 'none') THEN 'none' WHEN {_HAS_CHAT_PREAMBLE} THEN 'chatty'
        WHEN {_EXTRACTED_SUMMARY} = '' THEN 'emptied' ELSE 'ok' END AS verdict,
    CASE WHEN verdict IN ('none', 'chatty') THEN 'None' ELSE {_EXTRACTED_SUMMARY} END AS cleaned
FROM (SELECT summary_id, coalesce({trim_whitespace("summary")}, '') AS answer FROM summaries)
"""

COMPLETED_SUMMARY_STORE = f"""
WITH kept AS (
    SELECT {trim_whitespace("description")} AS text, first(summary ORDER BY summary_id) AS summary
    FROM summaries WHERE text <> '' AND {trim_whitespace("summary")} <> '' GROUP BY text)
SELECT text AS description, summary, 'kept' AS origin FROM kept
UNION ALL
SELECT text, {take_first_words("text", 12)}, 'new'
FROM (SELECT {trim_whitespace("description")} AS text FROM tickets WHERE text <> '' EXCEPT SELECT text FROM kept)
"""

USABLE_SUMMARIES = f"""
SELECT {trim_whitespace("description")} AS text, first({trim_whitespace("summary")} ORDER BY summary_id) AS summary
FROM summaries WHERE text <> '' AND lower({trim_whitespace("summary")}) NOT IN ('none', 'nan', '') GROUP BY text
"""

QUALIFYING_TICKETS = f"""
SELECT * FROM (SELECT *, {trim_whitespace("description")} AS text FROM tickets) JOIN ({USABLE_SUMMARIES}) USING (text)
WHERE cause IS NOT NULL AND category IS NOT NULL
"""

ENRICHED_SUMMARIES = f"""
SELECT ticket_id, text AS description, summary, cause, category,
    coalesce(array_to_string([{trim_whitespace("c")} FOR c IN comments], ' | '), '') AS comments
FROM ({QUALIFYING_TICKETS}) QUALIFY ticket_id = min(ticket_id) OVER (PARTITION BY text)
"""

ENRICHMENT_OUTCOMES = f"""
SELECT category,
    CASE WHEN coalesce({trim_whitespace("description")}, '') = '' THEN 'no_description'
        WHEN {trim_whitespace("description")} NOT IN (SELECT text FROM ({USABLE_SUMMARIES})) THEN 'no_summary'
        WHEN cause IS NULL OR category IS NULL THEN 'no_metadata'
        WHEN ticket_id IN (SELECT ticket_id FROM ({ENRICHED_SUMMARIES})) THEN 'kept' ELSE 'duplicate' END AS fate,
    count(*) AS tickets
FROM tickets GROUP BY 1, 2
"""
