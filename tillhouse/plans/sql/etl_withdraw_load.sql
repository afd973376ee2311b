-- uses: surviving_rows AS valid_rows, valid_as_described AS described_sales, mart_rows
SELECT invoice_id, s.row_id, m.date, m.branch, m.city, m.customer_type, m.gender, m.product_line, m.payment,
       m.quantity, m.total, s.is_promoted
FROM mart_rows m JOIN valid_rows s USING (invoice_id)
