WITH texts AS (
    SELECT doc_id, item_id::VARCHAR AS item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id, item ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT doc_id, item, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), item_windows AS (
    SELECT item, run FROM ahead WHERE item IS NOT NULL AND (len(run) = 10 OR place = 1)
), document_windows AS (
    SELECT doc_id, place, run[:width] AS run
    FROM ahead JOIN (SELECT DISTINCT len(run) AS width FROM item_windows) ON width <= len(run)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item, unnest(range(place, place + len(run))) AS hit
    FROM document_windows JOIN item_windows USING (run)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
