-- uses: described_sales AS stored_sales, loadable_sales
SELECT date, datetime, unit_price, quantity, rating, false AS is_added FROM stored_sales
UNION ALL
SELECT date, datetime, unit_price, quantity, rating, true FROM loadable_sales
