-- uses: valid_rows
WITH arrivals AS (
    SELECT *, row_number() OVER (ORDER BY load_date, row_id) AS turn FROM valid_rows
), firsts AS (
    SELECT *,
           min(turn) OVER (PARTITION BY branch, city) AS branch_turn,
           min(turn) OVER (PARTITION BY customer_type) AS customer_type_turn,
           min(turn) OVER (PARTITION BY gender) AS gender_turn,
           min(turn) OVER (PARTITION BY product_line) AS product_line_turn,
           min(turn) OVER (PARTITION BY payment) AS payment_turn
    FROM arrivals
)
SELECT invoice_id,
       dense_rank() OVER (ORDER BY branch_turn) AS branch_id,
       dense_rank() OVER (ORDER BY customer_type_turn) AS customer_type,
       dense_rank() OVER (ORDER BY gender_turn) AS gender,
       dense_rank() OVER (ORDER BY product_line_turn) AS product_line,
       dense_rank() OVER (ORDER BY payment_turn) AS payment,
       datetime, unit_price, quantity, rating
FROM firsts
