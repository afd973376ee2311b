-- uses: raw_fields
SELECT column_name,
       count(*) FILTER (text IS NULL) AS null_rows,
       count(*) FILTER (text = '') AS empty_rows,
       count(failure) AS unconvertible_rows,
       count(*) FILTER (length(text) > width) AS overlong_rows,
       count(DISTINCT text) AS distinct_values,
       max(length(text))::INT AS max_length
FROM raw_fields
GROUP BY ALL
