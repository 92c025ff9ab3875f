-- Distinct viewers of the 24 hours before every fifth minute.
WITH visits AS (
    SELECT DISTINCT user_id, event_time // 300 AS pane
    FROM behavior_log
    WHERE behavior = 'pv' AND user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT (pane + step) * 300000 AS window_end_ms, count(DISTINCT user_id) AS visitors
FROM visits, range(1, 289) AS steps(step)
GROUP BY ALL
