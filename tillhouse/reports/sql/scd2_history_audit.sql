-- uses: stored_versions
WITH dated AS (
    SELECT * FROM stored_versions WHERE start_ts <= end_ts
), pairs AS (
    SELECT dimension, natural_id, count(*) AS found
    FROM dated a JOIN dated b USING (dimension, natural_id)
    WHERE a.id < b.id AND greatest(a.start_ts, b.start_ts) < least(a.end_ts, b.end_ts)
    GROUP BY ALL
), gaps AS (
    SELECT dimension, natural_id, sum(greatest(start_ts - reached, 0))::BIGINT AS found
    FROM (
        SELECT *, max(end_ts) OVER (PARTITION BY dimension, natural_id ORDER BY start_ts, id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
        FROM dated
    )
    GROUP BY ALL
), counts AS (
    SELECT dimension, natural_id, count(*) AS versions,
           count(*) FILTER (is_current) AS current_versions,
           count(*) FILTER ((is_current IS TRUE) != (end_ts IS NOT DISTINCT FROM DATE '2999-01-01')) AS flag_mismatches,
           count(*) FILTER (start_ts IS NULL OR end_ts IS NULL OR start_ts > end_ts) AS bad_dates,
           count(*) FILTER (start_ts = end_ts) AS empty_versions,
           count(*) - count(DISTINCT [value, city]) AS repeated_versions
    FROM stored_versions
    WHERE natural_id IS NOT NULL
    GROUP BY ALL
)
SELECT counts.* EXCLUDE (repeated_versions), coalesce(pairs.found, 0) AS overlapping_pairs,
       coalesce(gaps.found, 0) AS gap_days, repeated_versions,
       current_versions = 1 AND flag_mismatches = 0 AND bad_dates = 0 AND overlapping_pairs = 0 AND gap_days = 0
           AND repeated_versions = 0 AS is_sound
FROM counts LEFT JOIN pairs USING (dimension, natural_id) LEFT JOIN gaps USING (dimension, natural_id)
