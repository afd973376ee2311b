-- uses: mart_rows
SELECT product_line, sum(quantity)::BIGINT AS quantity FROM mart_rows GROUP BY ALL
