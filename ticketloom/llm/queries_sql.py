"""Brute-force DuckDB SQL reference implementations for some of the queries."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

LARGEST_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, r.vec_id, list_dot_product(q.vector, r.vector)::BIGINT AS score
    FROM vectors q JOIN vectors r ON q.vec_id != r.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
linked AS (
    SELECT *, if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS first
    FROM payloads)
SELECT page_id, payload_bytes, payload_digest, if(first IS NULL, 'response', 'revisit') AS record_type,
    first AS refers_to
FROM linked
"""

WINDOW_DEDUPLICATED_DOCS = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place,
        unnest([array_to_string(words[i : i + 34], ' ') FOR i IN range(1, len(words) - 33)]) AS passage
    FROM split),
counted AS (SELECT doc_id, word, place, count(passage) OVER (PARTITION BY passage) AS occurrences FROM placed),
judged AS (
    SELECT *, max(occurrences) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) > 1 AS goes FROM counted)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

URL_VERDICTS = """
WITH rules(verdict, rule_host, rule_path) AS (VALUES
    ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
    ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
addresses AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path, translate(
        regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages),
-- Of the canonical form this states users, ports, stray dots and empty segments, but not escapes or dot segments.
forms AS (
    SELECT page_id, 'written' AS form, host, path FROM addresses
    UNION ALL
    SELECT page_id, 'canonical',
        trim(regexp_replace(regexp_replace(host, '(?s)^.*@|:[0-9]*$', '', 'g'), '[.]+', '.', 'g'), '.'),
        regexp_replace('/' || path, '/+', '/', 'g')
    FROM addresses),
winners AS (
    SELECT page_id, form, verdict, rule_host || rule_path AS rule
    FROM forms JOIN rules ON suffix('.' || host, '.' || rule_host) AND prefix(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY page_id, form ORDER BY length(rule) DESC) = 1)
SELECT page_id, host, path, w.rule, coalesce(w.verdict, c.verdict, if(host = '', 'block', 'allow')) AS verdict,
    c.rule AS canonical_rule
FROM addresses
LEFT JOIN (FROM winners WHERE form = 'written') w USING (page_id)
LEFT JOIN (FROM winners WHERE form = 'canonical') c USING (page_id)
"""

SOURCE_DIVERGENCES = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
uses AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 10),
sources AS (SELECT DISTINCT lang, source FROM docs),
cells AS (
    SELECT lang, source, term, count(doc) AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL),
shares AS (SELECT *, 1 + 1000000000::HUGEINT * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p FROM cells),
overall AS (SELECT lang, term, 1 + 1000000000::HUGEINT * (n + 2) // sum(n + 2) OVER (PARTITION BY lang) AS q FROM kept),
sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL),
findings AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN sources others(lang, item) USING (lang) LEFT JOIN sums USING (lang, source, item)
    WHERE source != item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM shares JOIN overall USING (lang, term) WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM findings QUALIFY part = 'pair' OR rank <= 10
"""
