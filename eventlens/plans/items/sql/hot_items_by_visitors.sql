-- The three items with most distinct viewers per sliding hour.
WITH counts AS (
    SELECT (event_time // 300 + step) * 300 * 1000 AS window_end_ms, item_id, count(DISTINCT user_id) AS visitors
    FROM behavior_log, range(1, 13) AS steps(step)
    WHERE behavior = 'pv' AND user_id IS NOT NULL AND item_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT window_end_ms,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY visitors DESC, item_id)::INT AS item_rank,
       item_id, visitors
FROM counts
QUALIFY item_rank <= 3
