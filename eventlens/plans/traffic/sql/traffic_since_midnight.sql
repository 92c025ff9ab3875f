-- The day's views and visitors so far, at the end of each hour that has a view.
WITH page_views AS (
    SELECT user_id, event_time // 86400 AS day_number, event_time // 3600 AS hour_number
    FROM behavior_log
    WHERE behavior = 'pv' AND event_time IS NOT NULL
)
SELECT (hours.hour_number + 1) * 3600000 AS window_end_ms, count(*) AS views, count(DISTINCT user_id) AS visitors
FROM (SELECT DISTINCT day_number, hour_number FROM page_views) AS hours
JOIN page_views USING (day_number)
WHERE page_views.hour_number <= hours.hour_number
GROUP BY ALL
