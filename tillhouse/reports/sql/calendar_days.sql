-- One sale-shaped row per day of the calendar, to be given the attributes of its day.
SELECT day::DATE AS date, day AS datetime, NULL::DOUBLE AS unit_price, NULL::INT AS quantity
FROM generate_series(DATE '2019-01-01', DATE '2068-12-31', INTERVAL 1 DAY) AS days (day)
