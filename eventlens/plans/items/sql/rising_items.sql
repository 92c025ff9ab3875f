-- The three items whose views grew most over the hour before.
WITH counts AS (
    SELECT (event_time // 3600 + 1) * 3600000 AS window_end_ms, item_id, count(*) AS views
    FROM behavior_log
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT counts.*, coalesce(earlier.views, 0) AS previous_views
    FROM counts
    LEFT JOIN counts AS earlier
        ON earlier.item_id = counts.item_id AND earlier.window_end_ms = counts.window_end_ms - 3600000
)
SELECT window_end_ms,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY views - previous_views DESC, item_id)::INT AS item_rank,
       item_id, views, previous_views
FROM compared
WHERE views > previous_views
QUALIFY item_rank <= 3
