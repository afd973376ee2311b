-- uses: mart_rows
SELECT CASE grouping(year_actual, quarter_actual, month_actual)
           WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all' END AS time_level,
       CASE grouping(city, branch) WHEN 0 THEN 'branch' WHEN 1 THEN 'city' ELSE 'all' END AS place_level,
       year_actual, quarter_actual, month_actual, city, branch, count(*) AS purchases,
       sum(quantity)::BIGINT AS quantity, sum(total)::DECIMAL(28, 4) AS total,
       sum(gross_income)::DECIMAL(28, 4) AS gross_income
FROM mart_rows
GROUP BY ROLLUP (year_actual, quarter_actual, month_actual), ROLLUP (city, branch)
HAVING count(*) > 0
