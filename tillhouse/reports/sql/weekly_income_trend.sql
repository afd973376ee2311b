-- uses: gross_income_by_week_product_line AS sold
WITH weeks AS (
    SELECT product_line,
           unnest(generate_series(min(first_day_of_week), max(first_day_of_week), INTERVAL 7 DAY))::DATE AS monday
    FROM sold
    GROUP BY product_line
), series AS (
    SELECT w.product_line, w.monday, coalesce(s.gross_income, 0) AS income
    FROM weeks w
    LEFT JOIN sold s ON s.product_line IS NOT DISTINCT FROM w.product_line AND s.first_day_of_week = w.monday
)
SELECT product_line, monday AS first_day_of_week, income AS gross_income,
       (income - lag(income) OVER line) / nullif(abs(lag(income) OVER line), 0) AS growth,
       (sum(income) OVER (line ROWS 3 PRECEDING))::DOUBLE / count(*) OVER (line ROWS 3 PRECEDING) AS average_4_weeks,
       (sum(income) OVER line)::DECIMAL(28, 4) AS running_income
FROM series
WINDOW line AS (PARTITION BY product_line ORDER BY monday)
