WITH used AS (
    SELECT 'nds_sales' AS table_name,
           unnest(['branch_id', 'customer_type', 'gender', 'product_line', 'payment']) AS column_name,
           unnest([branch_id, customer_type, gender, product_line, payment]) AS missing_id
    FROM nds_sales
    UNION ALL
    SELECT 'nds_branch', 'city_id', city_id FROM nds_branch
)
SELECT *, count(*) AS row_count
FROM used
WHERE missing_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM nds_branch WHERE column_name = 'branch_id' AND id = missing_id)
  AND NOT EXISTS (SELECT 1 FROM nds_lookup WHERE kind = replace(column_name, 'city_id', 'city') AND id = missing_id)
GROUP BY ALL
