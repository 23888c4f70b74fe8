"""DuckDB reference queries for the expected output of the deterministic topic jobs."""

from ticketloom.plans.corpus_sql import build_ngram_query
from ticketloom.plans.shared_sql import STOP_WORDS, TOPIC_TEXT, extract_letter_tokens

TOPIC_CENTROIDS = """
SELECT topic, max(tickets) AS tickets, list(mean ORDER BY place) AS centre
FROM (
    SELECT topic, place, avg(x::DOUBLE) AS mean, count(*) AS tickets
    FROM (SELECT topic, unnest(embedding) AS x, generate_subscripts(embedding, 1) AS place FROM topic_tickets)
    WHERE topic >= 0 GROUP BY topic, place)
GROUP BY topic
"""

_TEXTS = f"SELECT ticket_id, topic, {TOPIC_TEXT} AS text FROM topic_tickets WHERE topic IS NOT NULL"

_TERM_COUNTS = f"""
WITH counts AS (
    SELECT ticket_id, topic, term, count(*) AS tf
    FROM ({build_ngram_query("topic_tickets", "ticket_id")}) JOIN ({_TEXTS}) USING (ticket_id) GROUP BY ALL)
SELECT *, ln(1 + (SELECT sum(tf) / count(DISTINCT topic) FROM counts) / sum(tf) OVER (PARTITION BY term)) AS factor
FROM counts
"""

TOPIC_KEYWORDS = f"""
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY round(weight, 9) DESC, term)::INT AS rank, term, weight
FROM (
    SELECT topic, term, sum(tf) / sum(sum(tf)) OVER (PARTITION BY topic) * max(factor) AS weight
    FROM ({_TERM_COUNTS}) GROUP BY topic, term)
QUALIFY rank <= 10
"""

REPRESENTATIVE_TICKETS = f"""
WITH vectors AS (SELECT *, tf * factor AS x FROM ({_TERM_COUNTS})),
summed AS (
    SELECT topic, term, sum(x) AS y, sqrt(sum(sum(x) ** 2) OVER (PARTITION BY topic)) AS length
    FROM vectors GROUP BY topic, term),
cosines AS (
    SELECT ticket_id, sum(x * y) / sqrt(sum(x * x)) / max(length) AS cosine
    FROM vectors JOIN summed USING (topic, term) GROUP BY ticket_id)
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY round(similarity, 9) DESC, ticket_id)::INT AS rank,
    ticket_id, text, similarity
FROM (SELECT *, coalesce(cosine, 0) AS similarity FROM ({_TEXTS}) LEFT JOIN cosines USING (ticket_id))
QUALIFY rank <= 3
"""

_KEYWORD_LISTS = f"SELECT topic, list(term ORDER BY rank) AS terms FROM ({TOPIC_KEYWORDS}) GROUP BY topic"

TOPIC_OVERVIEW = f"""
SELECT topic, tickets, array_to_string([topic::VARCHAR] || coalesce(terms[:4], []), '_') AS name,
    coalesce(terms, []) AS representation, representative_docs
FROM (SELECT topic, count(*) AS tickets FROM ({_TEXTS}) GROUP BY topic)
JOIN (SELECT topic, list(text ORDER BY rank) AS representative_docs FROM ({REPRESENTATIVE_TICKETS}) GROUP BY topic)
    USING (topic)
LEFT JOIN ({_KEYWORD_LISTS}) USING (topic)
"""

FIRST_TEXTS = f"SELECT topic, list(text ORDER BY ticket_id)[:8] AS docs FROM ({_TEXTS}) GROUP BY topic"

TOPIC_SAMPLES = f"""
SELECT topic, if(topic = -1, 'Outlier / Noise', coalesce(terms[1], '')) AS topic_label,
    if(topic = -1, '', coalesce(array_to_string(terms[:8], ', '), '')) AS keywords,
    {", ".join(f"coalesce(docs[{n}], '') AS doc_{n}" for n in range(1, 9))}
FROM ({FIRST_TEXTS}) LEFT JOIN ({_KEYWORD_LISTS}) USING (topic)
"""

_WORD_PROBABILITIES = f"""
SELECT topic, word, count(*) AS n, n / sum(n) OVER (PARTITION BY topic) AS word_in_topic,
    n / sum(n) OVER (PARTITION BY word) AS topic_of_word,
    sum(n) OVER (PARTITION BY word) / sum(n) OVER () AS word_share,
    sum(n) OVER (PARTITION BY topic) / sum(n) OVER () AS topic_share
FROM (SELECT topic, unnest({extract_letter_tokens("description")}) AS word FROM topic_tickets WHERE topic >= 0)
WHERE word NOT IN ({STOP_WORDS}) GROUP BY topic, word
"""

RELEVANT_WORDS = f"""
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY round(relevance, 9) DESC, word)::INT AS rank,
    word, relevance, topic_share AS prevalence
FROM (SELECT *, 0.6 * ln(word_in_topic) + 0.4 * ln(word_in_topic / word_share) AS relevance FROM ({_WORD_PROBABILITIES}))
QUALIFY rank <= 30
"""

SALIENT_WORDS = f"""
SELECT row_number() OVER (ORDER BY round(saliency, 9) DESC, word)::INT AS rank, *
FROM (
    SELECT word, sum(n)::BIGINT AS occurrences,
        max(word_share) * sum(topic_of_word * ln(topic_of_word / topic_share)) AS saliency
    FROM ({_WORD_PROBABILITIES}) GROUP BY word)
QUALIFY rank <= 30
"""

TOPIC_DIVERGENCES = f"""
WITH shares AS (SELECT topic, word, word_in_topic AS p FROM ({_WORD_PROBABILITIES}))
SELECT least(own.topic, other.topic) AS topic_a, greatest(own.topic, other.topic) AS topic_b,
    sum(own.p * ln(2 * own.p / (own.p + coalesce(theirs.p, 0)))) / 2 AS divergence
FROM shares own JOIN (SELECT DISTINCT topic FROM shares) other ON other.topic <> own.topic
LEFT JOIN shares theirs ON theirs.topic = other.topic AND theirs.word = own.word
GROUP BY 1, 2
"""
