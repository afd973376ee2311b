-- uses: mart_rows
WITH days AS (
    SELECT store, date, lag(date) OVER (PARTITION BY store ORDER BY date) AS previous
    FROM mart_rows
    WHERE store IS NOT NULL
)
SELECT store AS branch_id, previous + 1 AS gap_start, date - 1 AS gap_end, (date - previous - 1)::INT AS gap_days
FROM days
WHERE date - previous > 3
