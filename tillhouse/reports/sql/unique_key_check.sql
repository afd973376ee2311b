-- uses: stored_versions
WITH keys (table_name, key_value, has_null) AS (
    SELECT 'nds_lookup', json_object('kind', kind, 'value', value), value IS NULL FROM nds_lookup
    UNION ALL
    SELECT 'nds_branch', json_object('branch', branch, 'city_id', city_id), city_id IS NULL FROM nds_branch
    UNION ALL
    SELECT 'nds_sales', json_object('invoice_id', invoice_id), invoice_id IS NULL FROM nds_sales
    UNION ALL
    SELECT 'fact_sales', json_object('invoice_id', invoice_id), invoice_id IS NULL FROM fact_sales
    UNION ALL
    SELECT 'nds_lookup', json_object('kind', kind, 'id', id), id IS NULL FROM nds_lookup
    UNION ALL
    SELECT 'nds_branch', json_object('id', id), id IS NULL FROM nds_branch
    UNION ALL
    SELECT 'fact_sales', json_object('id', id), id IS NULL FROM fact_sales
    UNION ALL
    SELECT 'dim_' || dimension, json_object('id', id), id IS NULL FROM stored_versions
    UNION ALL
    SELECT 'dim_' || dimension, json_object(dimension || '_id', natural_id), natural_id IS NULL
    FROM stored_versions
    WHERE end_ts = DATE '2999-01-01'
)
SELECT table_name, key_value::VARCHAR AS key_value, count(*) AS row_count
FROM keys
GROUP BY ALL
HAVING count(*) > 1 OR bool_or(has_null)
