-- The distinct feed rows that a merge doesn't ignore, with their turn.
SELECT * REPLACE (CASE WHEN dimension = 'branch' THEN city END AS city),
       row_number() OVER (ORDER BY load_date, feed_id) AS turn
FROM (SELECT DISTINCT * FROM dim_feed)
WHERE natural_id IS NOT NULL AND value IS NOT NULL
  AND (dimension IN ('customer_type', 'gender', 'product_line', 'payment')
       OR (dimension = 'branch' AND city IS NOT NULL))
