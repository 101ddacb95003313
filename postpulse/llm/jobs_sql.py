"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

EXACT_COPIES = r"""
WITH compared AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS squeezed
    FROM documents
)
SELECT doc_id,
       first(doc_id) OVER (PARTITION BY squeezed ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY squeezed) AS group_size,
       doc_id = keep_id AS kept,
       sha256(squeezed) AS text_sha256
FROM compared
"""

NEAR_COPIES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 4, 1) + 1)]
    ) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id, doc_id = min(other_id) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""
