-- uses: mart_rows
SELECT gender, customer_type, sum(total)::DECIMAL(28, 4) AS total FROM mart_rows GROUP BY ALL
