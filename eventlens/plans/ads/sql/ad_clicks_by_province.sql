-- Clicks per province in the hour before every fifth second.
WITH counts AS (
    SELECT (event_time // 5 + step) * 5000 AS end_ms, province, count(*) AS click_count
    FROM ad_click_log, range(1, 721) AS steps(step)
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
SELECT strftime(epoch_ms(end_ms), '%Y-%m-%d %H:%M:%S') AS window_end, province, click_count
FROM counts
