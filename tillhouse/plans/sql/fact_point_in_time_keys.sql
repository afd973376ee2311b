-- uses: stored_versions
WITH stored_keys AS (
    SELECT id, datetime::DATE AS day,
           unnest(['branch', 'customer_type', 'gender', 'product_line', 'payment']) AS dimension,
           unnest([branch_id, customer_type_id, gender_id, product_line_id, payment_id]) AS stored_key
    FROM fact_sales
), new_keys AS (
    SELECT k.id, k.dimension, k.stored_key, coalesce(v.id, 0) AS new_key
    FROM stored_keys k
    LEFT JOIN stored_versions s ON s.dimension = k.dimension AND s.id = k.stored_key
    LEFT JOIN stored_versions v
        ON v.dimension = k.dimension AND v.natural_id = s.natural_id AND v.start_ts <= k.day AND k.day < v.end_ts
    QUALIFY row_number() OVER (PARTITION BY k.id, k.dimension ORDER BY v.start_ts DESC, v.id DESC) = 1
)
SELECT id,
       max(new_key) FILTER (dimension = 'branch') AS branch_id,
       max(new_key) FILTER (dimension = 'customer_type') AS customer_type_id,
       max(new_key) FILTER (dimension = 'gender') AS gender_id,
       max(new_key) FILTER (dimension = 'product_line') AS product_line_id,
       max(new_key) FILTER (dimension = 'payment') AS payment_id,
       (count(*) FILTER (new_key IS DISTINCT FROM stored_key))::INT AS changed_keys
FROM new_keys
GROUP BY id
