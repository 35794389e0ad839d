-- Assumes that doc_id is unique.
WITH worded AS (
    SELECT doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), item_windows AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[i : i + 9], ' ')
                   FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM worded
    WHERE doc_id IS NULL AND len(words) > 0
), document_windows AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[i : i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM worded, (SELECT DISTINCT width FROM item_windows)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS place
    FROM document_windows JOIN item_windows USING (width, passage)
), sizes AS (
    SELECT doc_id, len(words) AS n_words FROM worded WHERE doc_id IS NOT NULL
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM sizes LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
