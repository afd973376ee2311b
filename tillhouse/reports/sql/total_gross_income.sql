-- uses: mart_rows
SELECT sum(gross_income)::DECIMAL(28, 4) AS gross_income FROM mart_rows
