-- uses: valid_rows
SELECT branch, city, count(*) AS purchases,
       count(*) FILTER (delay < 0) AS future_dated,
       count(*) FILTER (delay IN (0, 1)) AS on_time,
       count(*) FILTER (delay BETWEEN 2 AND 7) AS within_week,
       count(*) FILTER (delay BETWEEN 8 AND 31) AS within_month,
       count(*) FILTER (delay > 31) AS later,
       max(delay)::INT AS max_delay
FROM (SELECT branch, city, load_date - date AS delay FROM valid_rows)
GROUP BY ALL
