-- The offers of branch values that no open version has at their turn.
-- uses: feed_offers
WITH marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM dim_branch v
        WHERE v.branch_id = o.natural_id AND v.branch = o.value AND v.city = o.city AND v.end_ts = DATE '2999-01-01'
    ) AS was_open
    FROM feed_offers o
    WHERE dimension = 'branch'
)
SELECT * EXCLUDE (was_open)
FROM marked
QUALIFY turn >= min(turn) FILTER (NOT was_open) OVER (PARTITION BY natural_id)
    AND [value, city] IS DISTINCT FROM lag([value, city]) OVER (PARTITION BY natural_id ORDER BY turn)
