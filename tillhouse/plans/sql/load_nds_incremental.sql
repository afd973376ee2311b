-- uses: accepted_rows, nds_lookup_keys, matchable_branches
SELECT invoice_id,
       (SELECT min(id) FROM matchable_branches b WHERE b.branch = s.branch AND b.city = s.city) AS branch_id,
       (SELECT min(id) FROM nds_lookup_keys WHERE kind = 'customer_type' AND value = s.customer_type) AS customer_type,
       (SELECT min(id) FROM nds_lookup_keys WHERE kind = 'gender' AND value = s.gender) AS gender,
       (SELECT min(id) FROM nds_lookup_keys WHERE kind = 'product_line' AND value = s.product_line) AS product_line,
       (SELECT min(id) FROM nds_lookup_keys WHERE kind = 'payment' AND value = s.payment) AS payment,
       datetime, unit_price, quantity, rating
FROM accepted_rows s
