-- uses: landed_rows AS raw_sales, valid_rows
WITH facts AS (
    SELECT * FROM valid_rows WHERE year(datetime) BETWEEN 2019 AND 2068
), staged AS (
    SELECT (SELECT count(*) FROM raw_sales) AS raw_sales, count(*) AS valid_sales, count(*) AS nds_sales,
           (SELECT count(*) FROM raw_sales) - count(*) AS errors, count(DISTINCT city) AS nds_city,
           count(DISTINCT [branch, city]) AS nds_branch, count(DISTINCT customer_type) AS nds_customer_type,
           count(DISTINCT gender) AS nds_gender, count(DISTINCT product_line) AS nds_product_line,
           count(DISTINCT payment) AS nds_payment
    FROM valid_rows
), star AS (
    SELECT count(*) AS fact_sales, count(*) AS fact_sales_mart, 18263::BIGINT AS dim_calendar,
           count(DISTINCT [branch, city]) + 1 AS dim_branch, count(DISTINCT customer_type) + 1 AS dim_customer_type,
           count(DISTINCT gender) + 1 AS dim_gender, count(DISTINCT product_line) + 1 AS dim_product_line,
           count(DISTINCT payment) + 1 AS dim_payment
    FROM facts
)
SELECT * FROM (UNPIVOT staged ON COLUMNS(*) INTO NAME table_name VALUE row_count)
UNION ALL
SELECT * FROM (UNPIVOT star ON COLUMNS(*) INTO NAME table_name VALUE row_count)
