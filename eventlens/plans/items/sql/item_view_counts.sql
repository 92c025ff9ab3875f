-- Views of each item in the hour before every fifth minute.
SELECT (event_time // 300 + step) * 300 * 1000 AS window_end_ms, item_id, count(*) AS views
FROM behavior_log, range(1, 13) AS steps(step)
WHERE behavior = 'pv' AND item_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
