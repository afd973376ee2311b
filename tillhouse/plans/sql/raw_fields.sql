-- One row per raw row and field, with its converted value or the code of its failed conversion.
WITH rules (position, column_name, kind, width) AS (
    VALUES (1, 'invoice_id', 'code', 11), (2, 'branch', 'code', 1), (3, 'city', 'text', 20),
           (4, 'customer_type', 'text', 10), (5, 'gender', 'text', 10), (6, 'product_line', 'text', 255),
           (7, 'unit_price', 'double', NULL), (8, 'quantity', 'int', NULL), (9, 'tax', 'double', NULL),
           (10, 'total', 'double', NULL), (11, 'date', 'date', NULL), (12, 'time', 'time', NULL),
           (13, 'payment', 'text', 32), (14, 'cogs', 'double', NULL), (15, 'gross_margin_percentage', 'double', NULL),
           (16, 'gross_income', 'double', NULL), (17, 'rating', 'double', NULL)
), fields AS (
    SELECT row_id, load_date, unnest(range(1, 18)) AS position,
           unnest([invoice_id, branch, city, customer_type, gender, product_line, unit_price, quantity, tax, total,
                   date, time, payment, cogs, gross_margin_percentage, gross_income, rating]) AS text
    FROM raw_sales
), parts AS (
    SELECT *, trim(text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS bare,
           regexp_replace(bare, '^(\d\d?)/(\d\d?)/(\d{4})$', '\3-\1-\2') AS iso,
           regexp_extract(bare, '^(\d\d?):(\d\d)(?::(\d\d)(\.\d+)?)?[\t-\r ]*([AaPp][Mm])?$',
                          ['h', 'm', 's', 'fraction', 'half']) AS clock,
           try_cast(clock['h'] AS INT) AS h, try_cast(clock['m'] AS INT) AS m,
           coalesce(try_cast(clock['s'] AS INT), 0) AS s,
           CASE upper(clock['half']) WHEN 'AM' THEN h % 12 WHEN 'PM' THEN h % 12 + 12 ELSE h END AS full_hour,
           ((full_hour * 3600 + m * 60 + s + ('0' || clock['fraction'])::DECIMAL(18, 6))::DECIMAL(38, 6)
               * 1000000)::BIGINT AS elapsed,
           regexp_full_match(lower(bare), '[+-]?(nan|inf|infinity)') AND strlen(bare) = length(bare) AS is_special,
           CASE kind WHEN 'int' THEN regexp_full_match(bare, '[+-]?\d+')
                     WHEN 'double' THEN is_special OR regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     WHEN 'date' THEN regexp_full_match(iso, '\d{4}-\d\d?-\d\d?')
                     WHEN 'time' THEN h IS NOT NULL END AS has_shape,
           try_cast(bare AS DOUBLE) AS parsed
    FROM fields JOIN rules USING (position)
)
SELECT row_id, load_date, position, column_name, text, width,
       CASE kind WHEN 'code' THEN rtrim(text[:width], ' ') WHEN 'text' THEN text[:width] END AS cut,
       CASE WHEN kind = 'int' AND has_shape THEN try_cast(bare AS INT)
            WHEN kind = 'double' AND has_shape
                 AND (is_special OR (isfinite(parsed) AND (parsed != 0 OR NOT regexp_matches(bare, '^[^eE]*[1-9]'))))
            THEN parsed END AS number,
       CASE WHEN kind = 'date' AND has_shape AND iso NOT LIKE '0000%' THEN try_cast(iso AS DATE) END AS day,
       CASE WHEN kind = 'time' AND m < 60 AND s < 60 AND (clock['half'] = '' OR h <= 12) AND elapsed <= 86400000000
            THEN elapsed END AS micros,
       CASE WHEN text IS NULL OR width IS NOT NULL OR number IS NOT NULL OR day IS NOT NULL OR micros IS NOT NULL
            THEN NULL
            WHEN kind IN ('int', 'double') THEN if(has_shape, '22003', '22P02')
            ELSE if(has_shape, '22008', '22007') END AS failure
FROM parts
