-- Sales inside the calendar, with the attributes of their day and their unrounded amounts.
-- uses: described_sales
WITH sales AS (
    SELECT *, unit_price * quantity AS cogs, cogs / 100 * 5 AS tax, cogs + tax AS total,
           (sign(epoch_us(datetime)) * ((abs(epoch_us(datetime)) + 500000) // 1000000))::BIGINT AS epoch,
           date_trunc('week', date)::DATE AS first_day_of_week,
           date_trunc('quarter', date)::DATE AS first_day_of_quarter
    FROM described_sales
    WHERE year(date) BETWEEN 2019 AND 2068
)
SELECT * REPLACE (make_timestamp(epoch * 1000000) AS datetime),
       hour(sales.datetime)::INT AS hour,
       minute(sales.datetime)::INT AS minute,
       day(date) || coalesce(CASE WHEN day(date) // 10 != 1 THEN ['st', 'nd', 'rd'][day(date) % 10] END, 'th')
           AS day_suffix,
       dayname(date) AS day_name,
       isodow(date)::INT AS day_of_week,
       day(date)::INT AS day_of_month,
       (date - first_day_of_quarter + 1)::INT AS day_of_quarter,
       dayofyear(date)::INT AS day_of_year,
       ceil(day(date) / 7)::INT AS week_of_month,
       week(date)::INT AS week_of_year,
       month(date)::INT AS month_actual,
       monthname(date) AS month_name,
       monthname(date)[:3] AS month_name_short,
       quarter(date)::INT AS quarter_actual,
       ['First', 'Second', 'Third', 'Fourth'][quarter(date)] AS quarter_name,
       year(date)::INT AS year_actual,
       first_day_of_week + 6 AS last_day_of_week,
       make_date(year(date), month(date), 1) AS first_day_of_month,
       last_day(date) AS last_day_of_month,
       last_day(make_date(year(date), quarter(date) * 3, 1)) AS last_day_of_quarter,
       make_date(year(date), 1, 1) AS first_day_of_year,
       make_date(year(date), 12, 31) AS last_day_of_year,
       strftime(date, '%m%Y') AS mmyyyy,
       strftime(date, '%m%d%Y') AS mmddyyyy,
       isodow(date) > 5 AS weekend,
       (total - cogs) / nullif(total, 0) * 100 AS gross_margine_percentage,
       tax AS gross_income
FROM sales
