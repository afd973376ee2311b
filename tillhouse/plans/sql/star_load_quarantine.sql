-- The sales that are held back, without the reason.
-- uses: loadable_sales
SELECT * FROM nds_sales ANTI JOIN fact_sales USING (invoice_id) ANTI JOIN loadable_sales USING (invoice_id)
