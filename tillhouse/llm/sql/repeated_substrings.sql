WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS content, octet_length(content) AS n_bytes FROM documents
), strings AS (
    SELECT doc_id, place, md5_number(content[place + 1:place + 200]) AS digest
    FROM (SELECT doc_id, content, unnest(range(n_bytes - 199)) AS place FROM texts)
), cuts AS (
    SELECT doc_id, place, true AS repeats FROM strings QUALIFY count(*) OVER (PARTITION BY digest) > 1
    UNION ALL SELECT doc_id, n_bytes, false FROM texts
), gaps AS (
    -- What is kept before each removed run, and before the end of the text.
    SELECT *, lag(place + 200) OVER (PARTITION BY doc_id ORDER BY place) AS removed_until
    FROM cuts QUALIFY removed_until IS NULL OR place > removed_until OR NOT repeats
)
SELECT doc_id, n_bytes, (n_bytes - sum(octet_length(kept)))::BIGINT AS n_removed,
       count(*) FILTER (repeats) AS n_spans, sha256(unhex(string_agg(hex(kept), '' ORDER BY place))) AS kept_sha256
FROM (SELECT *, content[coalesce(removed_until, 0) + 1:place] AS kept FROM gaps JOIN texts USING (doc_id))
GROUP BY doc_id, n_bytes
