-- Stored branches whose city is stored too, and the branches that the batch adds.
-- uses: accepted_rows
WITH known AS (
    SELECT b.id, b.branch, c.value AS city FROM nds_branch b JOIN nds_lookup c ON c.kind = 'city' AND c.id = b.city_id
), unseen AS (
    SELECT branch, city, min(turn) AS turn FROM accepted_rows ANTI JOIN known USING (branch, city) GROUP BY ALL
)
SELECT *, false AS is_new FROM known
UNION ALL
SELECT coalesce((SELECT max(id) FROM nds_branch), 0) + row_number() OVER (ORDER BY turn), branch, city, true
FROM unseen
