-- uses: resolved_sales
SELECT * EXCLUDE (natural_ids) FROM resolved_sales
