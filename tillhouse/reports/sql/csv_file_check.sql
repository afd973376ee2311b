-- uses: csv_records
WITH findings AS (
    SELECT file_id, count(*) AS records,
           min(record_no) FILTER (len(fields) != 17) AS first_bad,
           arg_min(len(fields), record_no) FILTER (len(fields) != 17) AS its_fields
    FROM csv_records
    WHERE record_no > 0
    GROUP BY ALL
)
SELECT file_id,
       CASE WHEN len(string_split(content, '"')) % 2 = 0 THEN 'unclosed_quote'
            WHEN first_bad IS NOT NULL THEN 'field_count'
            WHEN records IS NULL THEN 'empty'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'field_count' THEN first_bad END AS bad_record_no,
       CASE WHEN status = 'field_count' THEN its_fields::INT END AS bad_field_count,
       CASE WHEN status = 'ok' THEN records ELSE 0 END AS loaded_records,
       nullif(first(file_id) OVER (PARTITION BY content ORDER BY load_date, file_id), file_id) AS copy_of
FROM sales_files LEFT JOIN findings USING (file_id)
