-- uses: resolved_sales
SELECT *, datetime::DATE AS date
FROM resolved_sales ANTI JOIN fact_sales USING (invoice_id)
WHERE (datetime IS NULL OR year(datetime) BETWEEN 2019 AND 2068)
  AND branch || city || customer_type || gender || product_line || payment IS NOT NULL
