-- uses: valid_as_described AS described_sales, stream_weekly_income
SELECT * FROM stream_weekly_income
