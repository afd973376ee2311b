-- uses: mart_rows
SELECT first_day_of_week, product_line, sum(gross_income)::DECIMAL(28, 4) AS gross_income FROM mart_rows GROUP BY ALL
