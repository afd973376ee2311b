-- uses: total_gross_income, gross_income_by_week, total_items_sold, quantity_by_product_line
-- uses: gross_income_by_week_product_line, total_by_gender_customer_type, total_by_gender_payment
-- uses: total_by_payment_product_line, purchases_by_hour, purchases_by_day_of_week
WITH points (tab, chart, label, series, amount) AS (
    SELECT 'overview', 'total_gross_income', NULL::VARCHAR, NULL::VARCHAR, * FROM total_gross_income
    UNION ALL
    SELECT 'overview', 'gross_income_by_week', first_day_of_week, NULL, gross_income FROM gross_income_by_week
    UNION ALL
    SELECT 'overview', 'total_items_sold', NULL, NULL, * FROM total_items_sold
    UNION ALL
    SELECT 'overview', 'quantity_by_product_line', product_line, NULL, quantity FROM quantity_by_product_line
    UNION ALL
    SELECT 'overview', 'gross_income_by_week_product_line', * FROM gross_income_by_week_product_line
    UNION ALL
    SELECT 'stats', 'total_by_gender_customer_type', * FROM total_by_gender_customer_type
    UNION ALL
    SELECT 'stats', 'total_by_gender_payment', * FROM total_by_gender_payment
    UNION ALL
    SELECT 'stats', 'total_by_payment_product_line', * FROM total_by_payment_product_line
    UNION ALL
    SELECT 'stats', 'purchases_by_hour', hour, NULL, purchases FROM purchases_by_hour
    UNION ALL
    SELECT 'stats', 'purchases_by_day_of_week', day_of_week, NULL, purchases FROM purchases_by_day_of_week
)
SELECT * REPLACE (amount::DECIMAL(28, 4) AS amount) FROM points
