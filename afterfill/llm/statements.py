"""DuckDB reference queries over ``documents``, used by tests to check the SQL-expressible parts of corpus queries."""

TEXT_MEASURES_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_covered
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS word_no FROM repeated) GROUP BY doc_id
), lined AS (
    SELECT *, list_filter(string_split(text, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM texts
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""

LICENCE_NAMES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts
), pairs AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w AS head,
        lead(word, 2) OVER w || ' ' || lead(word, 3) OVER w AS rest
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), named AS (
    SELECT doc_id, place, CASE
        WHEN head = 'gnu general' AND rest = 'public license' THEN 'gpl' WHEN head = 'apache license' THEN 'apache'
        WHEN head = 'cc by' THEN 'cc-by' WHEN head = 'mit license' THEN 'mit' END AS licence
    FROM pairs WHERE licence IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(licence) AS n_base, min(place) AS first_word,
    max(place) AS last_word, coalesce(string_agg(DISTINCT licence, ',' ORDER BY licence), '') AS base_labels
FROM texts LEFT JOIN named USING (doc_id) GROUP BY doc_id
"""
