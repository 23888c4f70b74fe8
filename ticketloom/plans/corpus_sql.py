"""DuckDB reference queries for the expected output of the text cleaning and corpus jobs."""

from ticketloom.plans.shared_sql import (
    NON_WHITESPACE_PATTERN,
    WHITESPACE_PATTERN,
    STOP_WORDS,
    TOPIC_TEXT,
    extract_letter_tokens,
    words,
)

_PHONE_PATTERN = r"\d{3}-\d{3}-\d{4}"


def _remove_patterns(expr: str, *patterns: str) -> str:
    for pattern in patterns:
        expr = f"regexp_replace({expr}, '{pattern}', '', 'g')"
    return expr


def _collapse_whitespace(expr: str) -> str:
    return f"trim(regexp_replace({expr}, '{WHITESPACE_PATTERN}+', ' ', 'g'))"


def _remove_boilerplate(expr: str) -> str:
    signature_patterns = (
        "(?i)Ysolde Quenderby(Director)?",
        rf"\*P.*?{_PHONE_PATTERN}",
        "Fernwhistle Food Depot.*",
    )
    return _collapse_whitespace(
        _remove_patterns(
            expr,
            "On .* wrote:",
            *signature_patterns,
            r"\|",
            r"\[.*?\]",
            f"https?://{NON_WHITESPACE_PATTERN}+",
        )
    )


def _remove_punctuation(expr: str) -> str:
    expr = _remove_patterns(
        expr, "(?s)<.*?>", r"(?s)\{.*?\}", '(?s)".*?"', '![^"]*!', r"(?s)\[.*?\]"
    )
    expr = _remove_patterns(expr, rf"(https?://|www\.){NON_WHITESPACE_PATTERN}+")
    # Each match consumes the delimiter after a phone number, so an adjacent number needs a second pass.
    for _ in range(2):
        expr = rf"regexp_replace({expr}, '(^|[^\pL\pN_]){_PHONE_PATTERN}($|[^\pL\pN_])', '\1phone number\2', 'g')"
    return _collapse_whitespace(_remove_patterns(expr, r"[^\w\s\v]"))


_FROM_TICKETS_WITH_DESCRIPTION = "FROM tickets WHERE description IS NOT NULL"
_WITHOUT_MARKUP_EXPR = _remove_punctuation(
    _remove_patterns(
        "description", f"(?m)^{WHITESPACE_PATTERN}*(From|Sent|To|Subject).*"
    )
)
_FULLY_CLEANED_EXPR = _remove_punctuation(
    _remove_boilerplate(
        _remove_patterns(
            "description", f"(?m)^{WHITESPACE_PATTERN}*(From|Sent|To|Subject):.*"
        )
    )
)

WITHOUT_BOILERPLATE = f"SELECT ticket_id, {_remove_boilerplate('description')} AS cleaned {_FROM_TICKETS_WITH_DESCRIPTION}"

WITHOUT_MARKUP = f"SELECT ticket_id, {_WITHOUT_MARKUP_EXPR} AS cleaned {_FROM_TICKETS_WITH_DESCRIPTION}"

CLEANED_DESCRIPTIONS = f"""
SELECT ticket_id, {_FULLY_CLEANED_EXPR} AS cleaned, len(regexp_extract_all(cleaned, '[^ ]+'))::INT AS words {_FROM_TICKETS_WITH_DESCRIPTION}
"""

CONTENT_LEMMAS = f"""
WITH cleaned AS (SELECT ticket_id, category, string_split(lower({_WITHOUT_MARKUP_EXPR}), ' ') AS words {_FROM_TICKETS_WITH_DESCRIPTION}),
lemmas AS (
    SELECT ticket_id, flatten(list({extract_letter_tokens("strip_accents(lemma)")} ORDER BY place)) AS lemmas
    FROM (SELECT * FROM cleaned, unnest(words) WITH ORDINALITY listed(token, place)) JOIN lexicon USING (token)
    WHERE pos IN ('NOUN', 'ADJ', 'VERB', 'ADV') GROUP BY ticket_id)
SELECT ticket_id, category, coalesce(array_to_string(lemmas, ' '), '') AS processed,
    coalesce(len(lemmas), 0)::INT AS tokens
FROM cleaned LEFT JOIN lemmas USING (ticket_id)
"""

_DOCUMENTS = f"""
SELECT ticket_id, coalesce(category, 'Unknown') AS category, {extract_letter_tokens("description")} AS tokens {_FROM_TICKETS_WITH_DESCRIPTION}
"""

CORPUS_SIZES = f"""
SELECT category, count(*) AS documents, sum(len(d.tokens))::BIGINT AS tokens,
    len(list_distinct(flatten(list(d.tokens)))) AS vocabulary, count(*) >= 10 AS modelled
FROM ({_DOCUMENTS}) d GROUP BY category
"""


def build_ngram_query(table: str, id_col: str) -> str:
    """Build a query with one row per unigram or bigram occurrence in a table's topic texts, excluding stop words."""
    return f"""
    WITH kept AS (
        SELECT {id_col}, word, lead(word) OVER (PARTITION BY {id_col} ORDER BY place) AS next_word
        FROM {table}, unnest({words(TOPIC_TEXT, 2)}) WITH ORDINALITY listed(word, place)
        WHERE word NOT IN ({STOP_WORDS}))
    SELECT {id_col}, word AS term, 1 AS words FROM kept
    UNION ALL
    SELECT {id_col}, word || ' ' || next_word, 2 FROM kept WHERE next_word IS NOT NULL"""


NGRAM_COUNTS = f"""
SELECT term, words, count(*) AS occurrences, count(DISTINCT row_no) AS tickets
FROM ({build_ngram_query("report_tickets", "row_no")}) GROUP BY term, words
"""


def _merge_phrases(documents_query: str) -> str:
    """Build a query for one pass of phrase merging. Overlapping bigrams are merged greedily from left to right."""
    return f"""
    WITH documents AS MATERIALIZED ({documents_query}),
    uses AS (
        SELECT ticket_id, category, place, a, lead(a) OVER (PARTITION BY ticket_id ORDER BY place) AS b
        FROM (SELECT *, unnest(tokens) AS a, generate_subscripts(tokens, 1) AS place FROM documents)),
    singles AS (SELECT category, a AS token, count(*) AS n FROM uses GROUP BY ALL),
    pairs AS (SELECT category, a, b, count(*) AS n FROM uses WHERE b IS NOT NULL GROUP BY ALL),
    variety AS (
        SELECT category, count(*) AS v FROM (SELECT category FROM singles UNION ALL SELECT category FROM pairs)
        GROUP BY category),
    phrases AS (
        SELECT p.category, a, b, true AS phrase FROM pairs p JOIN variety USING (category)
        JOIN singles x ON x.category = p.category AND x.token = a
        JOIN singles y ON y.category = p.category AND y.token = b
        WHERE (p.n - 5) * v > 50 * x.n * y.n),
    marked AS (
        SELECT *, phrase IS NOT NULL AND (place - coalesce(max(place) FILTER (phrase IS NULL) OVER so_far, 0)) % 2 = 1
            AS joins
        FROM uses LEFT JOIN phrases USING (category, a, b) WINDOW so_far AS (PARTITION BY ticket_id ORDER BY place)),
    merged AS (
        SELECT ticket_id, list(if(joins, a || '_' || b, a) ORDER BY place) AS merged
        FROM (SELECT * FROM marked QUALIFY NOT lag(joins, 1, false) OVER (PARTITION BY ticket_id ORDER BY place))
        GROUP BY ticket_id)
    SELECT ticket_id, category, coalesce(merged.merged, []) AS tokens
    FROM documents LEFT JOIN merged USING (ticket_id)"""


PHRASE_TOKENS = _merge_phrases(_merge_phrases(_DOCUMENTS))

_TERM_COUNTS = f"""
SELECT ticket_id, category, term, count(*)::INT AS tf FROM (SELECT *, unnest(tokens) AS term FROM ({_DOCUMENTS}))
GROUP BY ALL
"""

BAGS_OF_WORDS = f"""
WITH numbered AS (SELECT *, dense_rank() OVER (PARTITION BY category ORDER BY term) - 1 AS id FROM ({_TERM_COUNTS})),
bags AS (SELECT ticket_id, list(id ORDER BY id) AS ids, list(tf ORDER BY id) AS tfs FROM numbered GROUP BY 1)
SELECT ticket_id, category, coalesce(ids, []) AS term_ids, coalesce(tfs, []) AS counts
FROM ({_DOCUMENTS}) LEFT JOIN bags USING (ticket_id)
"""

TFIDF_WEIGHTS = f"""
SELECT ticket_id, term, category, tf, coalesce(raw / nullif(sqrt(sum(raw * raw) OVER document), 0), 0) AS weight
FROM (
    SELECT *, tf * log2(documents / count(*) OVER (PARTITION BY category, term)) AS raw
    FROM ({_TERM_COUNTS}) JOIN (SELECT category, count(*) AS documents FROM ({_DOCUMENTS}) GROUP BY 1) USING (category))
WINDOW document AS (PARTITION BY ticket_id)
"""

PRUNED_TERMS = f"""
WITH kept AS (SELECT * FROM ({TFIDF_WEIGHTS}) WHERE weight >= 0.04)
SELECT ticket_id, category, coalesce(listed, []) AS terms, coalesce(size, 0) AS vocabulary
FROM ({_DOCUMENTS})
LEFT JOIN (SELECT ticket_id, list(term ORDER BY term) AS listed FROM kept GROUP BY 1) USING (ticket_id)
LEFT JOIN (SELECT category, count(DISTINCT term) AS size FROM kept GROUP BY 1) USING (category)
"""
