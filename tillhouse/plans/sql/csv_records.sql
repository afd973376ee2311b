-- Every record of every file with its fields; the header is record 0.
WITH files AS (
    SELECT file_id, if(ends_with(content, chr(10)), content, content || chr(13) || chr(10)) AS content
    FROM sales_files
), tokens AS (
    SELECT file_id, unnest(pieces) AS token, generate_subscripts(pieces, 1) AS place
    FROM (SELECT file_id, regexp_extract_all(content, '[^",\r\n]+|\r\n|[",\r\n]') AS pieces FROM files)
), quoting AS (
    SELECT *, count(*) FILTER (token = '"') OVER so_far % 2 = 1 AS is_inside, lag(token) OVER so_far AS previous
    FROM tokens
    WINDOW so_far AS (PARTITION BY file_id ORDER BY place)
), roles AS (
    SELECT *, NOT is_inside AND token IN (chr(10), chr(13) || chr(10)) AS ends_record,
           NOT is_inside AND token = ',' AS ends_field
    FROM quoting
), numbered AS (
    SELECT *, count(*) FILTER (ends_record) OVER so_far - ends_record::INT AS record_no,
           count(*) FILTER (ends_field) OVER so_far - ends_field::INT AS field_no,
           CASE WHEN ends_record OR ends_field THEN ''
                WHEN token != '"' OR (is_inside AND previous = '"') THEN token
                ELSE '' END AS kept
    FROM roles
    WINDOW so_far AS (PARTITION BY file_id ORDER BY place)
), texts AS (
    SELECT file_id, record_no, field_no, string_agg(kept, '' ORDER BY place) AS text, bool_or(token = '"') AS is_quoted
    FROM numbered
    GROUP BY ALL
)
SELECT file_id, record_no, list(CASE WHEN is_quoted OR text != '' THEN text END ORDER BY field_no) AS fields
FROM texts
GROUP BY ALL
