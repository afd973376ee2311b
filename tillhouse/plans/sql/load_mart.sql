-- uses: mart_rows
SELECT id, invoice_id, date, datetime, epoch, hour, minute, day_suffix, day_name, day_of_week, day_of_month,
       day_of_quarter, day_of_year, week_of_month, week_of_year, month_actual, month_name, month_name_short,
       quarter_actual, quarter_name, year_actual, first_day_of_week, last_day_of_week, first_day_of_month,
       last_day_of_month, first_day_of_quarter, last_day_of_quarter, first_day_of_year, last_day_of_year, mmyyyy,
       mmddyyyy, weekend, branch, city, customer_type, gender, product_line, payment, unit_price, quantity, tax, total,
       cogs, gross_margine_percentage, gross_income, rating
FROM mart_rows
