-- uses: mart_rows
SELECT first_day_of_week, sum(gross_income)::DECIMAL(28, 4) AS gross_income FROM mart_rows GROUP BY ALL
