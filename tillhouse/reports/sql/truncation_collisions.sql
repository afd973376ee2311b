-- uses: raw_fields
WITH texts AS (
    SELECT column_name, cut, text, count(*) AS holders FROM raw_fields WHERE cut IS NOT NULL GROUP BY ALL
)
SELECT column_name, cut AS cut_value, count(*) AS raw_variants, sum(holders)::BIGINT AS row_count,
       sum(if(text = cut, 0, holders))::BIGINT AS changed_rows,
       first(text ORDER BY holders DESC, text) AS most_common_raw
FROM texts
GROUP BY column_name, cut
HAVING count(*) > 1
