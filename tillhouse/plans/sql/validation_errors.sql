-- The error table without the wording of its diagnostics.
-- uses: judged_rows
SELECT row_number() OVER (ORDER BY load_date, row_id) AS id, row_id, raw_invoice_id AS invoice_id, sql_state,
       column_name
FROM judged_rows
WHERE sql_state IS NOT NULL
