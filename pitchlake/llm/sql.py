"""Brute-force DuckDB reference queries that tests compare with the results of some of the built-in jobs."""

NEAR_DUPLICATE_DOCUMENTS = r"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, row_number() OVER () AS row_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingled AS MATERIALIZED (
    SELECT doc_id, row_id, list_distinct(
        [array_to_string(words[i:i + 4], ' ') FOR i IN generate_series(1, greatest(len(words) - 4, sign(len(words))))]
    ) AS shingles
    FROM worded
),
members AS MATERIALIZED (SELECT row_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled),
links AS MATERIALIZED (
    SELECT a.row_id AS source, b.row_id AS target
    FROM members a JOIN members b ON a.shingle = b.shingle AND a.row_id <> b.row_id
    GROUP BY a.row_id, b.row_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached(row_id, other_id) AS (
    SELECT row_id, doc_id FROM shingled
    UNION
    SELECT target, other_id FROM reached JOIN links ON source = row_id
),
smallest AS (SELECT row_id, min(other_id) AS component_id FROM reached GROUP BY row_id)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM shingled JOIN smallest USING (row_id)
"""
