"""DuckDB SQL reference queries for the workload jobs."""

from ticketloom.plans.shared_sql import NON_WHITESPACE_PATTERN, trim_whitespace, words

_WEEKDAYS = "SELECT n::INT AS weekday_no, dayname(DATE '2023-12-31' + n::INT) AS weekday FROM range(1, 8) days(n)"
_IS_CHANGE_REQUEST = "regexp_matches(lower(summary), 'cancel|reschedule|change|edit')"

CALENDAR_TABLE = rf"""
WITH times AS (
    SELECT row_no, {trim_whitespace("created")} AS cell,
        CASE WHEN regexp_full_match(cell, '\d{{4}}-\d\d-\d\d[ T]\d\d:\d\d:\d\d')
                THEN try_strptime(replace(cell, 'T', ' '), '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(cell, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d') THEN try_strptime(cell, '%m/%d/%Y %H:%M')
            WHEN regexp_full_match(cell, '\d{{12,13}}') THEN epoch_ms(try_cast(cell AS BIGINT) // 1000 * 1000)
        END AS parsed
    FROM workbook_rows)
SELECT row_no, coalesce(summary, 'No summary available') AS summary, coalesce(cause, 'Unknown') AS cause,
    coalesce(category, 'Uncategorized') AS category, coalesce(comments, '') AS comments,
    coalesce(cluster_label, 'Unlabeled') AS cluster_label, parsed AS created,
    year(parsed)::INT AS year, month(parsed)::INT AS month, day(parsed)::INT AS day, hour(parsed)::INT AS hour,
    strftime(parsed, '%H:%M:%S') AS time_of_day, dayname(parsed) AS weekday,
    date_trunc('month', parsed)::DATE AS month_start
FROM report_tickets LEFT JOIN times USING (row_no)
"""

MONTHLY_VOLUME = """
SELECT date_trunc('month', created)::DATE AS month_start, count(*) AS tickets
FROM tickets WHERE created IS NOT NULL GROUP BY 1
"""

WEEKDAY_VOLUME = f"""
SELECT weekday_no, weekday, nullif(count(created), 0) AS tickets
FROM ({_WEEKDAYS}) LEFT JOIN tickets ON isodow(created) = weekday_no GROUP BY 1, 2
"""

HOURLY_VOLUME = """
SELECT hour(created)::INT AS hour, count(*) AS tickets FROM tickets WHERE created IS NOT NULL GROUP BY 1
"""

WEEKDAY_HOUR_MATRIX = f"""
SELECT weekday_no, weekday, list(n ORDER BY hour) AS by_hour
FROM (
    SELECT weekday_no, weekday, hour, count(created) AS n
    FROM (SELECT *, unnest(range(24)) AS hour FROM ({_WEEKDAYS}))
    LEFT JOIN tickets ON isodow(created) = weekday_no AND hour(created) = hour GROUP BY ALL)
GROUP BY 1, 2
"""

TOP_CATEGORY_TREND = """
WITH filled AS (SELECT created, coalesce(category, 'Uncategorized') AS category FROM tickets)
SELECT date_trunc('month', created)::DATE AS month_start, category, count(*) AS tickets
FROM filled
WHERE created IS NOT NULL AND category IN (SELECT category FROM filled GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 5)
GROUP BY 1, 2
"""

CHANGE_REQUEST_TREND = f"""
SELECT date_trunc('month', created)::DATE AS month_start, count(*) AS tickets, count(*) FILTER ({_IS_CHANGE_REQUEST}) AS flagged
FROM topic_tickets WHERE created IS NOT NULL GROUP BY 1
"""

TOP_SUMMARY_WORDS = f"""
WITH uses AS (
    SELECT unnest(regexp_extract_all(translate(lower(coalesce(summary, 'No summary available')), '.,', ''),
        '{NON_WHITESPACE_PATTERN}+')) AS word
    FROM report_tickets)
SELECT row_number() OVER (ORDER BY count(*) DESC, word)::INT AS rank, word, count(*) AS occurrences
FROM uses
WHERE word NOT IN ('customer', 'the', 'a', 'to', 'of', 'and', 'is', 'for', 'in', 'on', 'with', 'this', 'that', 'an',
    'i', 'we', 'you', 'your', 'hi', 'thank', 'please', 'their', 'wants', 'about', 'from', 'if', 'they', 'due')
GROUP BY word QUALIFY rank <= 30
"""

TOP_DESCRIPTION_WORDS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, word)::INT AS rank, word, count(*) AS occurrences
FROM (SELECT unnest({words("description")}) AS word FROM tickets) GROUP BY word QUALIFY rank <= 100
"""

ALL_REPORTS = f"""
WITH calendar AS ({CALENDAR_TABLE}),
dated AS (SELECT *, strftime(created, '%Y-%m') AS ym, strftime(created, '%H') AS hh FROM calendar WHERE created NOTNULL)
SELECT 'monthly' AS report, ym AS period, '' AS item, count(*) AS n FROM dated GROUP BY ym
UNION ALL
SELECT 'weekday', '', weekday, nullif(count(ym), 0) FROM ({_WEEKDAYS}) LEFT JOIN dated USING (weekday) GROUP BY weekday
UNION ALL
SELECT 'hourly', hh, '', count(*) FROM dated GROUP BY hh
UNION ALL
SELECT 'heatmap', hh, weekday, count(ym)
FROM (SELECT weekday, printf('%02d', unnest(range(24))) AS hh FROM ({_WEEKDAYS})) LEFT JOIN dated USING (weekday, hh)
GROUP BY hh, weekday
UNION ALL
SELECT 'categories', ym, category, count(*) FROM dated
WHERE category IN (SELECT category FROM calendar GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 5) GROUP BY ym, category
UNION ALL
SELECT 'changes', ym, '', count(*) FILTER ({_IS_CHANGE_REQUEST}) FROM dated GROUP BY ym
UNION ALL
SELECT 'words', '', word, occurrences FROM ({TOP_SUMMARY_WORDS})
"""
