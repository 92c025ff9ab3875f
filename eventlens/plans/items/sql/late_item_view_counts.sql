-- Sliding view counts that accept views until the arrival clock is a minute past the window's end.
WITH clocked AS (
    SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM behavior_log
), placed AS (
    SELECT (event_time // 300 + step) * 300 AS window_end, item_id, clock
    FROM clocked, range(1, 13) AS steps(step)
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT window_end * 1000 AS window_end_ms, item_id, count(*) AS views,
       count(*) FILTER (clock >= window_end) AS late_views
FROM placed
WHERE clock IS NULL OR clock < window_end + 60
GROUP BY ALL
