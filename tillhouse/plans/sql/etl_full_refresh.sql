-- The rebuilt mart, without its generated ids.
-- uses: landed_rows AS raw_sales, valid_as_described AS described_sales, mart_rows
SELECT * FROM mart_rows
