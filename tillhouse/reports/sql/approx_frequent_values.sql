-- uses: raw_fields
SELECT column_name, text AS value, count(*) AS estimated_rows
FROM raw_fields
WHERE column_name IN ('invoice_id', 'city', 'product_line', 'payment') AND text IS NOT NULL
GROUP BY ALL
HAVING count(*) * 200 >= (SELECT count(*) FROM raw_sales)
