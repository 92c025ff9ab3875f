-- Page views per hour.
SELECT (event_time // 3600 + 1) * 3600000 AS window_end_ms, count(*) AS views
FROM behavior_log
WHERE behavior = 'pv' AND event_time IS NOT NULL
GROUP BY ALL
