-- What the valid rows carry into the star.
-- uses: valid_rows
SELECT invoice_id, datetime::DATE AS date, datetime, branch, city, customer_type, gender, product_line, payment,
       unit_price, quantity, rating
FROM valid_rows
