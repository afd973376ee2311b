SELECT f.* REPLACE (coalesce(strftime(nullif(n.datetime, f.datetime), '%Y%m%d')::INT, f.date) AS date,
                    n.datetime AS datetime, n.unit_price AS unit_price, n.quantity AS quantity, n.rating AS rating)
FROM fact_sales f JOIN nds_sales n ON n.invoice_id = f.invoice_id
WHERE (f.datetime, f.unit_price, f.quantity, f.rating) IS DISTINCT FROM (n.datetime, n.unit_price, n.quantity, n.rating)
  AND (n.datetime IS NULL OR year(n.datetime) BETWEEN 2019 AND 2068)
