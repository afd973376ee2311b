-- uses: mart_rows
WITH stores AS (
    SELECT branch, city, count(*) AS purchases, count(DISTINCT date) AS selling_days,
           sum(total)::DECIMAL(28, 4) AS total, median(total::DECIMAL(28, 5))::DOUBLE AS median_total,
           sum(rating)::DOUBLE / count(rating) AS mean_rating
    FROM mart_rows
    GROUP BY ALL
)
SELECT *, CASE WHEN total IS NOT NULL THEN rank() OVER (ORDER BY total DESC NULLS LAST) END AS total_rank,
       total / nullif(sum(total) OVER (), 0) AS total_share
FROM stores
