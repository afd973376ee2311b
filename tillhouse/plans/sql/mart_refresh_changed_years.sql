-- uses: stored_and_loadable_sales AS described_sales, mart_rows
SELECT year_actual, count(*) FILTER (NOT is_added) AS rows_before, count(*) FILTER (is_added) AS rows_added,
       count(*) AS rows_after, bool_or(is_added) AS is_changed, sum(gross_income)::DECIMAL(28, 4) AS gross_income
FROM mart_rows
GROUP BY ALL
