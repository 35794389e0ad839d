-- Assumes that doc_id is unique.
WITH RECURSIVE worded AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i : i + 3], ' ')
                   FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM worded
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), held AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT one.doc_id AS a, other.doc_id AS b
    FROM held AS one JOIN held AS other USING (shingle)
    GROUP BY a, b, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 85 * (one.n_shingles + other.n_shingles - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id)
GROUP BY ALL
