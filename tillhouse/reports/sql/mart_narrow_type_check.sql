-- uses: mart_rows
WITH cells AS (
    SELECT unnest(['id', 'quantity', 'rating', 'unit_price', 'tax', 'total', 'cogs', 'gross_income']) AS column_name,
           unnest([id::DECIMAL(38, 4), quantity, rating, unit_price, tax, total, cogs, gross_income]) AS value
    FROM mart_rows
)
SELECT column_name,
       count(*) FILTER (CASE column_name WHEN 'id' THEN value NOT BETWEEN -32768 AND 32767
                                         WHEN 'quantity' THEN value NOT BETWEEN -128 AND 127
                                         WHEN 'rating' THEN abs(value) >= 10
                                         WHEN 'unit_price' THEN abs(value) >= 100
                                         ELSE abs(value) >= 10000 END) AS unfit_rows,
       count(*) FILTER (value IS NULL) AS null_rows,
       min(value)::DOUBLE AS min_value, max(value)::DOUBLE AS max_value
FROM cells
GROUP BY ALL
