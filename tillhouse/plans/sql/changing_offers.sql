-- The offers of values that their natural id never had before.
-- uses: feed_offers, stored_versions
SELECT *
FROM feed_offers o
WHERE NOT EXISTS (
    SELECT 1 FROM stored_versions v
    WHERE v.dimension = o.dimension AND v.natural_id = o.natural_id AND v.value = o.value
      AND v.city IS NOT DISTINCT FROM o.city
)
QUALIFY turn = min(turn) OVER (PARTITION BY dimension, natural_id, value, city)
