-- uses: valid_rows
SELECT *, row_number() OVER (ORDER BY load_date, row_id) AS turn
FROM valid_rows
WHERE invoice_id NOT IN (SELECT invoice_id FROM nds_sales)
