-- uses: accepted_rows
WITH offers AS (
    SELECT turn, unnest(['city', 'customer_type', 'gender', 'product_line', 'payment']) AS kind,
           unnest([city, customer_type, gender, product_line, payment]) AS value
    FROM accepted_rows
), unseen AS (
    SELECT kind, value, min(turn) AS turn FROM offers ANTI JOIN nds_lookup USING (kind, value) GROUP BY ALL
)
SELECT kind, id, value, false AS is_new FROM nds_lookup
UNION ALL
SELECT kind,
       coalesce((SELECT max(id) FROM nds_lookup WHERE kind = unseen.kind), 0)
           + row_number() OVER (PARTITION BY kind ORDER BY turn),
       value, true
FROM unseen
