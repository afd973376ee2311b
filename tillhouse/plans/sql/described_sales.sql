-- The facts whose five keys resolve, with their day, their texts and two natural ids.
SELECT f.id, f.invoice_id,
       CASE WHEN f.date BETWEEN 20190101 AND 20681231 THEN try_strptime(f.date::VARCHAR, '%Y%m%d')::DATE END AS date,
       f.datetime, b.branch, b.city, t.customer_type, g.gender, l.product_line, p.payment,
       f.unit_price, f.quantity, f.rating, b.branch_id AS store, l.product_line_id AS line
FROM fact_sales f, dim_branch b, dim_customer_type t, dim_gender g, dim_product_line l, dim_payment p
WHERE b.id = f.branch_id AND t.id = f.customer_type_id AND g.id = f.gender_id AND l.id = f.product_line_id
  AND p.id = f.payment_id
