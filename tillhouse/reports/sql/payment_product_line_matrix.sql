-- uses: mart_rows
SELECT product_line,
       (sum(total) FILTER (payment = 'Cash'))::DECIMAL(28, 4) AS cash,
       (sum(total) FILTER (payment = 'Debit card'))::DECIMAL(28, 4) AS debit_card,
       (sum(total) FILTER (payment = 'Credit card'))::DECIMAL(28, 4) AS credit_card,
       (sum(total) FILTER (payment IS NULL OR payment NOT IN ('Cash', 'Debit card', 'Credit card')))::DECIMAL(28, 4)
           AS other_payment,
       sum(total)::DECIMAL(28, 4) AS all_payments
FROM mart_rows
GROUP BY ALL
