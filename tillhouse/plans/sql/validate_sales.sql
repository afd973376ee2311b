-- uses: valid_rows
SELECT row_id, invoice_id, branch, city, customer_type, gender, product_line, unit_price, quantity, tax, total, date,
       printf('%02d:%02d:%02d.%06d', micros // 3600000000, micros // 60000000 % 60, micros // 1000000 % 60,
              micros % 1000000) AS time,
       payment, cogs, gross_margin_percentage, gross_income, rating
FROM valid_rows
