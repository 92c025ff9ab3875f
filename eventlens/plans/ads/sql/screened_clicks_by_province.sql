-- Clicks within the daily limit, per province in the hour before every fifth second.
WITH passed AS (
    SELECT *
    FROM ad_click_log
    WHERE event_time IS NOT NULL
    QUALIFY user_id IS NULL OR ad_id IS NULL
         OR row_number() OVER (PARTITION BY user_id, ad_id, event_time // 86400 ORDER BY event_time, seq) <= 100
), counts AS (
    SELECT (event_time // 5 + step) * 5000 AS end_ms, province, count(*) AS click_count
    FROM passed, range(1, 721) AS steps(step)
    GROUP BY ALL
)
SELECT strftime(epoch_ms(end_ms), '%Y-%m-%d %H:%M:%S') AS window_end, province, click_count
FROM counts
