-- All versions after the load, without the ids of the added ones.
-- uses: loadable_sales, stored_versions
WITH offers AS (
    SELECT unnest(['branch', 'customer_type', 'gender', 'product_line', 'payment']) AS dimension,
           unnest(natural_ids) AS natural_id, unnest([branch, customer_type, gender, product_line, payment]) AS value,
           unnest([city]) AS city
    FROM loadable_sales
), added AS (
    SELECT * FROM offers EXCEPT SELECT dimension, natural_id, value, city FROM stored_versions
), marked AS (
    SELECT v.*, v.end_ts = DATE '2999-01-01' AND added.value IS NOT NULL AS closes
    FROM stored_versions v LEFT JOIN added USING (dimension, natural_id)
)
SELECT dimension, id AS stored_id, natural_id, value, city, start_ts,
       if(closes, DATE '2023-07-01', end_ts) AS end_ts, if(closes, false, is_current) AS is_current
FROM marked
UNION ALL
SELECT dimension, NULL, natural_id, value, city, DATE '2023-07-01', DATE '2999-01-01', true FROM added
