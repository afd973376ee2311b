-- uses: nds_lookup_keys, matchable_branches
SELECT b.id, b.branch, b.city_id, c.value AS city, false AS is_new
FROM nds_branch b LEFT JOIN nds_lookup_keys c ON c.kind = 'city' AND c.id = b.city_id
UNION ALL
SELECT b.id, b.branch, min(c.id), b.city, true
FROM matchable_branches b JOIN nds_lookup_keys c ON c.kind = 'city' AND c.value = b.city
WHERE b.is_new
GROUP BY b.id, b.branch, b.city
