-- uses: csv_records, csv_file_check
SELECT file_id, load_date, record_no,
       fields[1] AS invoice_id, fields[2] AS branch, fields[3] AS city, fields[4] AS customer_type,
       fields[5] AS gender, fields[6] AS product_line, fields[7] AS unit_price, fields[8] AS quantity,
       fields[9] AS tax, fields[10] AS total, fields[11] AS date, fields[12] AS time, fields[13] AS payment,
       fields[14] AS cogs, fields[15] AS gross_margin_percentage, fields[16] AS gross_income, fields[17] AS rating
FROM csv_records JOIN csv_file_check USING (file_id) JOIN sales_files USING (file_id)
WHERE status = 'ok' AND record_no > 0
