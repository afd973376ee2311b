-- uses: judged_rows
SELECT row_id, sql_state IS NULL AS is_valid, if(sql_state IS NULL, invoice_id, raw_invoice_id) AS invoice_id,
       sql_state, column_name
FROM judged_rows
