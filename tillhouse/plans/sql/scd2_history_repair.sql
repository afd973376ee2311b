-- uses: stored_versions
WITH usable AS (
    SELECT *, if(start_ts < DATE '2999-01-01', start_ts, NULL) AS usable_start,
           if(end_ts < DATE '2999-01-01', end_ts, NULL) AS usable_end
    FROM stored_versions
    WHERE natural_id IS NOT NULL
), dated AS (
    SELECT *, coalesce(usable_start, max(greatest(usable_start, usable_end)) OVER older, DATE '2019-01-01') AS new_start
    FROM usable
    WINDOW older AS (PARTITION BY dimension, natural_id ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), chained AS (
    SELECT *, lead(new_start, 1, DATE '2999-01-01') OVER history AS new_end, new_end = DATE '2999-01-01' AS is_last
    FROM dated
    WINDOW history AS (PARTITION BY dimension, natural_id ORDER BY new_start, end_ts NULLS LAST, id)
)
SELECT *, false AS is_changed FROM stored_versions WHERE natural_id IS NULL
UNION ALL
SELECT dimension, id, natural_id, value, city, new_start, new_end, is_last,
       (start_ts, end_ts, is_current) IS DISTINCT FROM (new_start, new_end, is_last)
FROM chained
