-- Rows per hour, category and behaviour.
SELECT event_time // 3600 * 3600 AS window_start, event_time // 3600 * 3600 + 3600 AS window_end,
       category_id, behavior, count(*) AS event_count
FROM behavior_log
WHERE event_time IS NOT NULL
GROUP BY ALL
