SELECT invoice_id,
       CASE WHEN count(f.id) = 0 THEN 'not_loaded'
            WHEN count(n.invoice_id) = 0 THEN 'fact_only'
            WHEN bool_or((f.datetime, f.unit_price, f.quantity, f.rating)
                         IS DISTINCT FROM (n.datetime, n.unit_price, n.quantity, n.rating)) THEN 'differs'
            WHEN count(f.id) > 1 THEN 'repeated'
            ELSE 'equal' END AS status,
       count(f.id) AS fact_rows, min(f.id) AS first_fact_id
FROM nds_sales n FULL JOIN fact_sales f USING (invoice_id)
WHERE invoice_id IS NOT NULL
GROUP BY invoice_id
