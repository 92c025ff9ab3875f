-- Views, visitors and first-time visitors per hour, per day and overall.
WITH page_views AS (
    SELECT user_id, event_time, event_time = min(event_time) OVER (PARTITION BY user_id) AS is_first
    FROM behavior_log
    WHERE behavior = 'pv' AND event_time IS NOT NULL
)
SELECT grain, event_time // size * size AS period_start, count(*) AS views, count(DISTINCT user_id) AS visitors,
       count(DISTINCT user_id) FILTER (is_first) AS new_visitors
FROM page_views, (VALUES ('hour', 3600), ('day', 86400), ('total', NULL)) AS grains(grain, size)
GROUP BY ALL
