-- The added mart rows, without their generated ids.
-- uses: batch_and_waiting_sales AS described_sales, mart_rows
SELECT invoice_id, date, datetime, branch, city, customer_type, gender, product_line, payment, unit_price, quantity,
       total, gross_income, rating
FROM mart_rows
