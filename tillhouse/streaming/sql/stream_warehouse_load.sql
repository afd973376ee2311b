-- uses: valid_as_described AS described_sales, mart_rows, load_nds
SELECT invoice_id, m.date, m.datetime, n.branch_id AS nds_branch_id, n.product_line AS nds_product_line_id,
       m.branch, m.city, m.customer_type, m.gender, m.product_line, m.payment, m.quantity, m.total, m.gross_income
FROM mart_rows m JOIN load_nds n USING (invoice_id)
