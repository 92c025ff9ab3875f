-- Clicks per province in the hour before every fifth second, and those from a user's 102nd of an arrival day on.
WITH clicks AS (
    SELECT province, event_time, user_id IS NOT NULL AND arrival_time_ms IS NOT NULL
           AND row_number() OVER (PARTITION BY user_id, arrival_time_ms // 86400000 ORDER BY seq) >= 102 AS flagged
    FROM ad_click_log LEFT JOIN ad_click_arrivals USING (seq)
    WHERE event_time IS NOT NULL
), counts AS (
    SELECT (event_time // 5 + step) * 5000 AS end_ms, province, count(*) AS click_count,
           count(*) FILTER (flagged) AS flagged_clicks
    FROM clicks, range(1, 721) AS steps(step)
    GROUP BY ALL
)
SELECT strftime(epoch_ms(end_ms), '%Y-%m-%d %H:%M:%S') AS window_end, province, click_count, flagged_clicks
FROM counts
