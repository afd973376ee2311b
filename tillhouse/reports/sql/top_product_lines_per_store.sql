-- uses: mart_rows
WITH lines AS (
    SELECT branch, city, year_actual, quarter_actual, product_line, sum(gross_income)::DECIMAL(28, 4) AS gross_income
    FROM mart_rows
    WHERE gross_income IS NOT NULL
    GROUP BY ALL
)
SELECT branch, city, year_actual, quarter_actual,
       (row_number() OVER (PARTITION BY branch, city, year_actual, quarter_actual
                           ORDER BY gross_income DESC, product_line NULLS LAST))::INT AS position,
       product_line, gross_income
FROM lines
QUALIFY position <= 3
