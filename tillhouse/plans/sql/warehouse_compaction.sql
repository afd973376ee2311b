-- The rows of each table, without the numbers of files.
-- uses: judged_rows
WITH placed AS (
    SELECT load_date, true AS raw_sales, sql_state IS NULL AS valid_sales, sql_state IS NOT NULL AS errors,
           sql_state IS NULL AS nds_sales, sql_state IS NULL AND year(datetime) BETWEEN 2019 AND 2068 AS fact_sales,
           sql_state IS NULL AND year(datetime) BETWEEN 2019 AND 2068 AS fact_sales_mart
    FROM judged_rows
    UNION ALL
    SELECT NULL, false, false, false, false, false, false
)
SELECT table_name,
       count(*) FILTER (is_in AND (table_name = 'raw_sales' OR load_date < DATE '2023-03-01')) AS rows_compacted,
       count(*) FILTER (is_in) AS rows_final
FROM (UNPIVOT placed ON COLUMNS(* EXCLUDE load_date) INTO NAME table_name VALUE is_in)
GROUP BY table_name
