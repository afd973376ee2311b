SELECT 'branch' AS dimension, id, branch_id AS natural_id, branch AS value, city, start_ts, end_ts, is_current
FROM dim_branch
UNION ALL
SELECT 'customer_type', id, customer_type_id, customer_type, NULL, start_ts, end_ts, is_current FROM dim_customer_type
UNION ALL
SELECT 'gender', id, gender_id, gender, NULL, start_ts, end_ts, is_current FROM dim_gender
UNION ALL
SELECT 'product_line', id, product_line_id, product_line, NULL, start_ts, end_ts, is_current FROM dim_product_line
UNION ALL
SELECT 'payment', id, payment_id, payment, NULL, start_ts, end_ts, is_current FROM dim_payment
