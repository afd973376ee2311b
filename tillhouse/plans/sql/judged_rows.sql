-- Every raw row, typed, with its first fault; sql_state is null for valid rows.
-- uses: raw_fields
WITH gathered AS (
    SELECT row_id, load_date,
           list(cut ORDER BY position) AS cuts, list(number ORDER BY position) AS numbers,
           max(day) AS date, max(micros) AS micros, max(text) FILTER (position = 1) AS raw_invoice_id,
           coalesce(arg_min([failure, column_name], position) FILTER (failure IS NOT NULL),
                    arg_min(['23502', column_name], position) FILTER (text IS NULL)) AS own_fault
    FROM raw_fields
    GROUP BY row_id, load_date
), ranked AS (
    SELECT *, own_fault IS NULL AS is_complete,
           row_number() OVER (PARTITION BY cuts[1], own_fault ORDER BY load_date, row_id) AS attempt
    FROM gathered
)
SELECT row_id, load_date, raw_invoice_id, is_complete,
       coalesce(own_fault[1], CASE WHEN attempt > 1 THEN '23505' END) AS sql_state,
       coalesce(own_fault[2], CASE WHEN attempt > 1 THEN 'invoice_id' END) AS column_name,
       cuts[1] AS invoice_id, cuts[2] AS branch, cuts[3] AS city, cuts[4] AS customer_type, cuts[5] AS gender,
       cuts[6] AS product_line, numbers[7] AS unit_price, numbers[8]::INT AS quantity, numbers[9] AS tax,
       numbers[10] AS total, date, micros, cuts[13] AS payment, numbers[14] AS cogs,
       numbers[15] AS gross_margin_percentage, numbers[16] AS gross_income, numbers[17] AS rating,
       date + to_microseconds(micros) AS datetime
FROM ranked
