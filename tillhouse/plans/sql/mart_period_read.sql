-- uses: mart_rows
SELECT date, city, count(*) AS purchases, sum(quantity)::BIGINT AS quantity, sum(total)::DECIMAL(28, 4) AS total
FROM mart_rows
WHERE date BETWEEN DATE '2020-12-21' AND DATE '2021-01-10'
GROUP BY ALL
