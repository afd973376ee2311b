-- The normalised sales whose six keys all find a row, with natural ids and texts.
-- uses: lookup_rows, branch_rows
SELECT s.invoice_id, s.datetime, b.branch, c.value AS city, t.value AS customer_type, g.value AS gender,
       l.value AS product_line, p.value AS payment, s.unit_price, s.quantity, s.rating,
       [s.branch_id, s.customer_type, s.gender, s.product_line, s.payment] AS natural_ids
FROM nds_sales s
JOIN branch_rows b ON b.id = s.branch_id
JOIN lookup_rows c ON c.kind = 'city' AND c.id = b.city_id
JOIN lookup_rows t ON t.kind = 'customer_type' AND t.id = s.customer_type
JOIN lookup_rows g ON g.kind = 'gender' AND g.id = s.gender
JOIN lookup_rows l ON l.kind = 'product_line' AND l.id = s.product_line
JOIN lookup_rows p ON p.kind = 'payment' AND p.id = s.payment
