-- uses: described_sales AS stored_sales, calendar_days AS described_sales, wide_rows
WITH sold AS (
    SELECT date, count(*) AS purchases, count(DISTINCT store) AS stores FROM stored_sales GROUP BY ALL
)
SELECT strftime(date, '%Y%m%d')::INT AS id, date, epoch, day_suffix, day_name, day_of_week, day_of_month,
       day_of_quarter, day_of_year, week_of_month, week_of_year, month_actual, month_name, month_name_short,
       quarter_actual, quarter_name, year_actual, first_day_of_week, last_day_of_week, first_day_of_month,
       last_day_of_month, first_day_of_quarter, last_day_of_quarter, first_day_of_year, last_day_of_year, mmyyyy,
       mmddyyyy, weekend, coalesce(purchases, 0) AS purchases, coalesce(stores, 0) AS stores
FROM wide_rows LEFT JOIN sold USING (date)
