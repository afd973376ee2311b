-- uses: csv_file_check, landed_rows AS raw_sales, judged_rows
WITH outcomes (load_date, step, is_written) AS (
    SELECT load_date, 'load_csv', true FROM judged_rows
    UNION ALL
    SELECT load_date, 'load_csv', false FROM sales_files JOIN csv_file_check USING (file_id)
    WHERE status NOT IN ('ok', 'empty')
    UNION ALL
    SELECT load_date, 'validate_sales', sql_state IS NULL FROM judged_rows
    UNION ALL
    SELECT load_date, 'load_nds', true FROM judged_rows WHERE sql_state IS NULL
    UNION ALL
    SELECT load_date, 'load_dwh', year(datetime) BETWEEN 2019 AND 2068 FROM judged_rows WHERE sql_state IS NULL
    UNION ALL
    SELECT load_date, 'load_mart', true FROM judged_rows
    WHERE sql_state IS NULL AND year(datetime) BETWEEN 2019 AND 2068
    UNION ALL
    SELECT day, unnest(['load_csv', 'validate_sales', 'load_nds', 'load_dwh', 'load_mart']), NULL
    FROM (VALUES (DATE '2021-12-31'), (DATE '2022-01-01')) days (day)
), counted AS (
    SELECT if(load_date < DATE '2022-01-01', 1, 2) AS delivery, step,
           count(*) FILTER (is_written) AS written, count(*) FILTER (NOT is_written) AS refused
    FROM outcomes
    GROUP BY ALL
)
SELECT *, (sum(written) OVER (PARTITION BY step ORDER BY delivery))::BIGINT AS stored FROM counted
