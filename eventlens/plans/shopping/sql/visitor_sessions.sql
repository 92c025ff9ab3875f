-- Visits: a user's events up to a pause of more than half an hour.
WITH pauses AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, seq) AS pause
    FROM behavior_log
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), visits AS (
    SELECT *, max(event_time) FILTER (pause IS NULL OR pause > 1800)
                  OVER (PARTITION BY user_id ORDER BY event_time, seq) AS session_start
    FROM pauses
)
SELECT user_id, session_start, max(event_time) AS session_end, count(*) AS event_count,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS buys
FROM visits
GROUP BY ALL
