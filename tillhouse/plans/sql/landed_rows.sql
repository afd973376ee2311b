-- The records of sound files, numbered like raw_sales.
-- uses: load_csv
SELECT row_number() OVER (ORDER BY load_date, file_id, record_no) AS row_id, * EXCLUDE (file_id, record_no)
FROM load_csv
