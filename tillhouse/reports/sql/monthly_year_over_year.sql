-- uses: mart_rows
WITH months AS (
    SELECT city, year_actual, month_actual, sum(total)::DECIMAL(28, 4) AS total FROM mart_rows GROUP BY ALL
)
SELECT m.*,
       (sum(m.total) OVER (PARTITION BY m.city, m.year_actual ORDER BY m.month_actual))::DECIMAL(28, 4) AS year_to_date,
       p.total AS previous_year_total, (m.total - p.total) / nullif(abs(p.total), 0) AS growth
FROM months m
LEFT JOIN months p
    ON p.city IS NOT DISTINCT FROM m.city AND p.year_actual = m.year_actual - 1 AND p.month_actual = m.month_actual
