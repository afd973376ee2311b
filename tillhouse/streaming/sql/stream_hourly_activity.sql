-- uses: valid_rows
SELECT city, date_trunc('hour', datetime) AS hour_start, count(*) AS purchases, sum(quantity)::BIGINT AS quantity
FROM valid_rows
WHERE load_date - datetime::DATE <= 7
GROUP BY ALL
