-- uses: judged_rows
SELECT load_date, count(*) AS raw_rows,
       count(*) FILTER (sql_state IS NULL) AS valid_rows,
       count(*) FILTER (sql_state IN ('22P02', '22003')) AS bad_numbers,
       count(*) FILTER (sql_state IN ('22007', '22008')) AS bad_dates_times,
       count(*) FILTER (sql_state = '23502') AS missing_fields,
       count(*) FILTER (sql_state = '23505') AS repeated_invoices,
       count(sql_state) / count(*) AS error_rate
FROM judged_rows
GROUP BY ALL
