-- The three most viewed items per sliding hour and category.
WITH counts AS (
    SELECT (event_time // 300 + step) * 300 * 1000 AS window_end_ms, category_id, item_id, count(*) AS views
    FROM behavior_log, range(1, 13) AS steps(step)
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND category_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT window_end_ms, category_id,
       row_number() OVER (PARTITION BY window_end_ms, category_id ORDER BY views DESC, item_id)::INT AS item_rank,
       item_id, views
FROM counts
QUALIFY item_rank <= 3
