-- uses: judged_rows
SELECT invoice_id, count(*) AS attempts, min(load_date) AS first_load_date,
       last(row_id ORDER BY load_date, row_id) AS last_row_id,
       last(sql_state ORDER BY load_date, row_id) AS sql_state,
       last(column_name ORDER BY load_date, row_id) AS column_name
FROM judged_rows ANTI JOIN nds_sales USING (invoice_id)
WHERE invoice_id IS NOT NULL
GROUP BY invoice_id
HAVING NOT bool_or(is_complete)
