-- Distinct viewers per hour.
SELECT (event_time // 3600 + 1) * 3600000 AS window_end_ms, count(DISTINCT user_id) AS visitors
FROM behavior_log
WHERE behavior = 'pv' AND user_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
