-- The first complete row of each invoice outside the loads of July 2022.
-- uses: judged_rows
SELECT *, sql_state IS NOT NULL AS is_promoted
FROM judged_rows
WHERE is_complete AND load_date NOT BETWEEN DATE '2022-07-01' AND DATE '2022-07-31'
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY load_date, row_id) = 1
