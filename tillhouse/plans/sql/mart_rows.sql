-- Going through text rounds the shortest decimal form of a double.
-- uses: wide_rows
SELECT * REPLACE (
    try_cast(unit_price::VARCHAR AS DECIMAL(12, 2)) AS unit_price,
    try_cast(tax::VARCHAR AS DECIMAL(18, 4)) AS tax,
    try_cast(total::VARCHAR AS DECIMAL(18, 4)) AS total,
    try_cast(cogs::VARCHAR AS DECIMAL(18, 2)) AS cogs,
    try_cast(gross_margine_percentage::VARCHAR AS DECIMAL(13, 10)) AS gross_margine_percentage,
    try_cast(gross_income::VARCHAR AS DECIMAL(18, 4)) AS gross_income,
    try_cast(rating::VARCHAR AS DECIMAL(3, 1)) AS rating
)
FROM wide_rows
