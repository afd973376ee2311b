-- uses: merged_versions
SELECT id, natural_id AS branch_id, value AS branch, city, start_ts, end_ts, is_current
FROM merged_versions
WHERE dimension = 'branch'
