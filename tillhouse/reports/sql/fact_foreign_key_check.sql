-- uses: stored_versions
WITH used AS (
    SELECT id, invoice_id,
           unnest(['date', 'branch_id', 'customer_type_id', 'gender_id', 'product_line_id', 'payment_id'])
               AS column_name,
           unnest([date, branch_id, customer_type_id, gender_id, product_line_id, payment_id]) AS key_value
    FROM fact_sales
), targets (column_name, key_value) AS (
    SELECT dimension || '_id', id FROM stored_versions
    UNION ALL
    SELECT 'date', strftime(day, '%Y%m%d')::BIGINT
    FROM generate_series(DATE '2019-01-01', DATE '2068-12-31', INTERVAL 1 DAY) AS days (day)
)
SELECT id, column_name, invoice_id, if(key_value IS NULL, 'null', 'orphan') AS problem, key_value
FROM used ANTI JOIN targets USING (column_name, key_value)
