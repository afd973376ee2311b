-- uses: merged_versions
SELECT * EXCLUDE (added_at, closed_at) FROM merged_versions
