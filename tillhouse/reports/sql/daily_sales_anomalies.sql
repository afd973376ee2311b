-- uses: mart_rows
WITH sold AS (
    SELECT city, date, count(*) AS purchases FROM mart_rows GROUP BY ALL
), days AS (
    SELECT city, min(date) AS first_day, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM sold
    GROUP BY city
), series AS (
    SELECT d.*, coalesce(s.purchases, 0) AS purchases,
           median(coalesce(s.purchases, 0)) OVER (PARTITION BY d.city, isodow(d.date) ORDER BY d.date
                                                  ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS baseline
    FROM days d LEFT JOIN sold s ON s.city IS NOT DISTINCT FROM d.city AND s.date = d.date
)
SELECT city, date, purchases, baseline, (purchases - baseline) / sqrt(baseline + 1) AS score,
       abs(score) >= 4 AS is_anomaly
FROM series
WHERE date >= first_day + 56 AND (purchases > 0 OR baseline > 0)
