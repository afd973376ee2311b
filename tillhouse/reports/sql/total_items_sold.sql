-- uses: mart_rows
SELECT sum(quantity)::BIGINT AS quantity FROM mart_rows
