WITH value_ids AS (
    SELECT kind, id, if(value IS NULL, id, min(id) OVER (PARTITION BY kind, lower(trim(value, ' ')))) AS survivor
    FROM nds_lookup
), store_ids AS (
    SELECT b.id, min(b.id) OVER (PARTITION BY b.branch, c.survivor) AS survivor
    FROM nds_branch b JOIN value_ids c ON c.kind = 'city' AND c.id = b.city_id
)
SELECT s.* REPLACE (coalesce(b.survivor, s.branch_id) AS branch_id,
                    coalesce(t.survivor, s.customer_type) AS customer_type, coalesce(g.survivor, s.gender) AS gender,
                    coalesce(l.survivor, s.product_line) AS product_line, coalesce(p.survivor, s.payment) AS payment),
       len(list_filter([b.survivor != b.id, t.survivor != t.id, g.survivor != g.id, l.survivor != l.id,
                        p.survivor != p.id], lambda is_changed: is_changed))::INT AS changed_keys
FROM nds_sales s
LEFT JOIN store_ids b ON b.id = s.branch_id
LEFT JOIN value_ids t ON t.kind = 'customer_type' AND t.id = s.customer_type
LEFT JOIN value_ids g ON g.kind = 'gender' AND g.id = s.gender
LEFT JOIN value_ids l ON l.kind = 'product_line' AND l.id = s.product_line
LEFT JOIN value_ids p ON p.kind = 'payment' AND p.id = s.payment
