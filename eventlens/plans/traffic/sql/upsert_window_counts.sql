-- Views, visitors and the last arrival per hour and item.
SELECT (event_time // 3600 + 1) * 3600000 AS window_end_ms, item_id, count(*) AS views,
       count(DISTINCT user_id) AS visitors, max(seq) AS last_seq
FROM behavior_log
WHERE behavior = 'pv' AND item_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
