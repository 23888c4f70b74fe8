"""DuckDB reference queries for the expected output of the deterministic classifier jobs."""

from ticketloom.plans.shared_sql import (
    CLASSIFIER_TEXT,
    SCORED_TICKETS,
    STOP_WORDS,
    trim_whitespace,
    words,
)

_SPLIT = "CASE WHEN md5('42:' || ticket_id) < '3333' THEN 'test' ELSE 'train' END"

TFIDF_FEATURES = f"""
WITH texts AS (SELECT ticket_id, {CLASSIFIER_TEXT} AS text, {_SPLIT} AS split FROM topic_tickets WHERE text NOTNULL),
counts AS (
    SELECT ticket_id, split, term, count(*) AS tf FROM (SELECT *, unnest({words("text", 2)}) AS term FROM texts)
    WHERE term NOT IN ({STOP_WORDS}) GROUP BY ALL),
vocabulary AS (
    SELECT term, ln((1 + (SELECT count(*) FROM texts WHERE split = 'train')) / (1 + count(*))) + 1 AS idf
    FROM counts WHERE split = 'train' GROUP BY term ORDER BY sum(tf) DESC, term LIMIT 5000)
SELECT ticket_id, term, split, tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY ticket_id)) AS weight
FROM counts JOIN vocabulary USING (term)
"""

TOKENIZED_DATASET = f"""
WITH texts AS (SELECT ticket_id, priority, {CLASSIFIER_TEXT} AS text FROM ({SCORED_TICKETS}) WHERE text IS NOT NULL),
tokenized AS (
    SELECT ticket_id, list(coalesce(token_no, 1) ORDER BY place) AS ids
    FROM (SELECT * FROM texts, unnest({words("text")}) WITH ORDINALITY listed(token, place))
    LEFT JOIN lexicon USING (token) GROUP BY ticket_id)
SELECT ticket_id, text, (dense_rank() OVER (ORDER BY priority) - 1)::INT AS label, {_SPLIT} AS split,
    list_resize(ids, 64, 0) AS input_ids, [(place < len(ids))::INT FOR place IN range(64)] AS attention_mask
FROM texts JOIN tokenized USING (ticket_id)
"""

PUNCTUATION_SCORES = f"""
SELECT ticket_id,
    [len(regexp_extract_all(text, '!')), 0.5, len(regexp_extract_all(text, '[?]'))]::DOUBLE[] AS logits,
    (list_position(logits, list_max(logits)) - 1)::INT AS label, ['High', 'Low', 'Medium'][label + 1] AS predicted
FROM (SELECT ticket_id, {CLASSIFIER_TEXT} AS text FROM tickets WHERE text IS NOT NULL)
"""

_LABELS_AND_PREDICTIONS = f"""
SELECT priority AS truth, predicted
FROM ({SCORED_TICKETS}) JOIN (
    SELECT ticket_id, coalesce({trim_whitespace("first(reply ORDER BY prompt_id, attempt)")}, '') AS predicted
    FROM model_replies WHERE task = 'priority' GROUP BY ticket_id) USING (ticket_id)
"""

CLASSIFICATION_REPORT = f"""
WITH rated AS ({_LABELS_AND_PREDICTIONS}),
counts AS (
    SELECT label, (SELECT count(*) FROM rated WHERE truth = label AND predicted = label) AS correct,
        (SELECT count(*) FROM rated WHERE predicted = label) AS chosen,
        (SELECT count(*) FROM rated WHERE truth = label) AS support
    FROM unnest(['High', 'Low', 'Medium']) labels(label)),
classes AS (
    SELECT *, coalesce(correct / nullif(chosen, 0), 0) AS p, coalesce(correct / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
        coalesce(support / nullif(sum(support) OVER (), 0), 0) AS share
    FROM counts),
overall AS (SELECT coalesce(avg((truth = predicted)::INT), 0) AS accuracy, count(*) AS support FROM rated)
SELECT label, p AS precision, r AS recall, f AS f1, support FROM classes
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'weighted avg', sum(p * share), sum(r * share), sum(f * share), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'accuracy', accuracy, accuracy, accuracy, support FROM overall
"""

CONFUSION_MATRIX = f"""
SELECT truth, count(*) FILTER (predicted = 'High') AS high, count(*) FILTER (predicted = 'Low') AS low,
    count(*) FILTER (predicted = 'Medium') AS medium,
    count(*) FILTER (predicted NOT IN ('High', 'Low', 'Medium')) AS invalid
FROM unnest(['High', 'Low', 'Medium']) labels(truth) LEFT JOIN ({_LABELS_AND_PREDICTIONS}) USING (truth) GROUP BY truth
"""
