-- Each ad's earliest busiest hour among those ending on a fifth second.
WITH clicks AS (
    SELECT * FROM ad_click_log WHERE ad_id IS NOT NULL AND event_time IS NOT NULL
), counts AS (
    SELECT ad_id, (event_time // 5 + step) * 5 AS peak_window_end, count(*) AS peak_clicks
    FROM clicks, range(1, 721) AS steps(step)
    GROUP BY ALL
), peaks AS (
    SELECT * FROM counts QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY peak_clicks DESC, peak_window_end) = 1
)
SELECT ad_id, count(*) AS click_count, peak_clicks, peak_window_end,
       count(DISTINCT user_id) FILTER (peak_window_end - event_time BETWEEN 1 AND 3600) AS peak_users
FROM clicks
JOIN peaks USING (ad_id)
GROUP BY ALL
