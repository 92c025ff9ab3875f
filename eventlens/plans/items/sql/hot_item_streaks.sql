-- Unbroken runs of windows in which an item is in the top three.
WITH counts AS (
    SELECT (event_time // 300 + step) * 300 * 1000 AS end_ms, item_id, count(*) AS views
    FROM behavior_log, range(1, 13) AS steps(step)
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY end_ms ORDER BY views DESC, item_id)::INT AS place
    FROM counts
    QUALIFY place <= 3
), entries AS (
    SELECT *, coalesce(end_ms - lag(end_ms) OVER (PARTITION BY item_id ORDER BY end_ms) > 300000, true) AS enters
    FROM ranked
), streaks AS (
    SELECT *, max(end_ms) FILTER (enters) OVER (PARTITION BY item_id ORDER BY end_ms) AS first_end_ms
    FROM entries
)
SELECT item_id, first_end_ms, max(end_ms) AS last_end_ms, count(*) AS window_count,
       min(place) AS best_rank, max(views) AS peak_views
FROM streaks
GROUP BY ALL
