-- uses: judged_rows
SELECT invoice_id, count(*) AS row_count,
       count(DISTINCT (branch, city, customer_type, gender, product_line, unit_price, quantity, tax, total, date,
                       micros, payment, cogs, gross_margin_percentage, gross_income, rating)) AS versions,
       versions > 1 AS is_conflict,
       first(row_id ORDER BY load_date, row_id) AS kept_row_id,
       min(load_date) AS first_load_date, max(load_date) AS last_load_date
FROM judged_rows
WHERE is_complete
GROUP BY invoice_id
HAVING count(*) > 1
