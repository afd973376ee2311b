-- uses: mart_rows
WITH stores AS (
    SELECT * FROM dim_branch WHERE is_current QUALIFY id = max(id) OVER (PARTITION BY branch_id)
)
SELECT m.store AS branch_id, m.year_actual, s.branch, s.city, count(*) AS purchases,
       sum(m.total)::DECIMAL(28, 4) AS total,
       count(*) FILTER (m.branch IS DISTINCT FROM s.branch OR m.city IS DISTINCT FROM s.city) AS restated_purchases
FROM mart_rows m LEFT JOIN stores s ON s.branch_id = m.store
GROUP BY ALL
