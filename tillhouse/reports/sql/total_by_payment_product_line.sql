-- uses: mart_rows
SELECT payment, product_line, sum(total)::DECIMAL(28, 4) AS total FROM mart_rows GROUP BY ALL
