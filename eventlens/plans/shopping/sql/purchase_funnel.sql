-- Users who viewed, then carted, then bought each item.
WITH viewed AS (
    SELECT user_id, item_id, min(event_time) AS viewed_at
    FROM behavior_log
    WHERE behavior = 'pv' AND user_id IS NOT NULL AND item_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
), carted AS (
    SELECT user_id, item_id, min(event_time) AS carted_at
    FROM viewed JOIN behavior_log USING (user_id, item_id)
    WHERE behavior = 'cart' AND event_time >= viewed_at
    GROUP BY ALL
), bought AS (
    SELECT user_id, item_id, min(event_time) AS bought_at
    FROM carted JOIN behavior_log USING (user_id, item_id)
    WHERE behavior = 'buy' AND event_time >= carted_at
    GROUP BY ALL
)
SELECT item_id, count(*) AS viewers, count(carted_at) AS carters, count(bought_at) AS buyers,
       buyers / viewers AS conversion
FROM viewed
LEFT JOIN carted USING (user_id, item_id)
LEFT JOIN bought USING (user_id, item_id)
GROUP BY item_id
