-- uses: merged_versions
SELECT dimension, id, natural_id, value, start_ts, end_ts, is_current FROM merged_versions WHERE dimension != 'branch'
