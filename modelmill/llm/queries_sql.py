"""DuckDB versions of the corpus queries that can be expressed in SQL.

They join on every shingle, so they are only suitable for small tables.
"""

from string import ascii_lowercase, ascii_uppercase

LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all({LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))]) AS s
    FROM words WHERE len(w) > 0
),
sizes AS (SELECT doc_id, count(s) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id AS source, b.doc_id AS target FROM sized a JOIN sized b USING (s)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, target FROM reached JOIN links ON source = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""

WORDS_SQL = (
    rf"regexp_extract_all({LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

CONTAMINATION_SQL = f"""
WITH words AS (SELECT doc_id, {WORDS_SQL} AS w FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {WORDS_SQL} AS w, least(len(w), 13) AS size FROM benchmark WHERE size > 0),
windows AS (
    SELECT item_id, unnest([array_to_string(w[i:i + size - 1], ' ') FOR i IN range(1, len(w) - size + 2)]) AS phrase
    FROM items
),
places AS (
    SELECT doc_id, size, unnest(range(1, len(w) - size + 2)) AS first,
           unnest([array_to_string(w[i:i + size - 1], ' ') FOR i IN range(1, len(w) - size + 2)]) AS phrase
    FROM words, (SELECT DISTINCT size FROM items)
),
hits AS (SELECT doc_id, item_id, unnest(range(first, first + size)) AS word FROM places JOIN windows USING (phrase))
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(w) AS n_words FROM words) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
