SELECT page_id, strlen(payload) AS payload_bytes,
       -- Five hexadecimal digits make four of base 32.
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + ((('0x' || substr(digest, place // 4 * 5 + 1, 5))::BIGINT >> (15 - 5 * (place % 4))) & 31)
           ] FOR place IN range(32)
       ], '') AS payload_digest,
       if(page_id = response, 'response', 'revisit') AS record_type,
       nullif(response, page_id) AS refers_to, NULL::VARCHAR AS fault
FROM (
    SELECT *, sha1(payload) AS digest, max(page_id) OVER (PARTITION BY payload) AS response
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
