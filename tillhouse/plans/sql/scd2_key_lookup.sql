-- uses: feed_offers, merged_versions
WITH met AS (
    SELECT o.feed_id, v.id, v.added_at = o.turn AS is_own,
           v.value = o.value AND v.city IS NOT DISTINCT FROM o.city AS matches,
           v.end_ts = DATE '2999-01-01' OR v.closed_at > o.turn AS is_open
    FROM feed_offers o
    JOIN merged_versions v ON v.dimension = o.dimension AND v.natural_id = o.natural_id AND v.added_at <= o.turn
), outcomes AS (
    SELECT feed_id, min(id) FILTER (matches) AS version_id,
           CASE WHEN bool_and(is_own) THEN 'new_key'
                WHEN bool_or(is_own) THEN 'changed'
                WHEN bool_or(matches AND is_open) THEN 'unchanged'
                ELSE 'expired_match' END AS action
    FROM met
    GROUP BY feed_id
)
SELECT DISTINCT feed_id, dimension, coalesce(action, 'ignored') AS action, version_id
FROM dim_feed LEFT JOIN outcomes USING (feed_id)
