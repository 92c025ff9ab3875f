-- Hourly figures without the views that arrive once the clock has reached their hour's end.
WITH clocked AS (
    SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM behavior_log
), judged AS (
    SELECT user_id, (event_time // 3600 + 1) * 3600 AS hour_end, coalesce(clock < hour_end, true) AS kept
    FROM clocked
    WHERE behavior = 'pv' AND event_time IS NOT NULL
)
SELECT hour_end * 1000 AS window_end_ms, count(*) FILTER (kept) AS views,
       count(DISTINCT user_id) FILTER (kept) AS visitors, count(*) FILTER (NOT kept) AS dropped_views
FROM judged
GROUP BY ALL
