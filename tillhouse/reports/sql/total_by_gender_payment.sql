-- uses: mart_rows
SELECT gender, payment, sum(total)::DECIMAL(28, 4) AS total FROM mart_rows GROUP BY ALL
