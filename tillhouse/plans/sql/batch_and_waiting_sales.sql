-- uses: valid_as_described, nds_lookup_keys AS lookup_rows, nds_branch_keys AS branch_rows, loadable_sales
SELECT * FROM valid_as_described ANTI JOIN nds_sales USING (invoice_id) ANTI JOIN fact_sales USING (invoice_id)
UNION ALL BY NAME
SELECT * EXCLUDE (natural_ids) FROM loadable_sales
