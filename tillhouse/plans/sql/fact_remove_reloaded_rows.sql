SELECT *, if(invoice_id IS NULL, 0, count(*) OVER (PARTITION BY invoice_id) - 1) AS removed_rows
FROM fact_sales
QUALIFY invoice_id IS NULL OR id = min(id) OVER (PARTITION BY invoice_id)
