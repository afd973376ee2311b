-- All versions after the feed, with the turns at which each was added and closed.
-- uses: changing_offers, stored_versions
WITH first_changes AS (
    SELECT dimension, natural_id, DATE '2999-01-01' AS end_ts, min(load_date) AS day, min(turn) AS turn
    FROM changing_offers
    GROUP BY ALL
)
SELECT dimension, id, natural_id, value, city, start_ts, coalesce(day, v.end_ts) AS end_ts,
       if(day IS NULL, is_current, false) AS is_current, 0 AS added_at, turn AS closed_at
FROM stored_versions v LEFT JOIN first_changes USING (dimension, natural_id, end_ts)
UNION ALL
SELECT dimension,
       coalesce((SELECT max(id) FROM stored_versions WHERE dimension = o.dimension), 0)
           + row_number() OVER (PARTITION BY dimension ORDER BY turn),
       natural_id, value, city, load_date, coalesce(lead(load_date) OVER history, DATE '2999-01-01'),
       lead(turn) OVER history IS NULL, turn, lead(turn) OVER history
FROM changing_offers o
WINDOW history AS (PARTITION BY dimension, natural_id ORDER BY turn)
