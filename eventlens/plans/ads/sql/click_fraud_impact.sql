-- Clicks and blocked clicks per day at three levels of place.
WITH clicks AS (
    SELECT *, epoch_ms(event_time * 1000)::DATE AS click_day,
           user_id IS NOT NULL AND ad_id IS NOT NULL
               AND row_number() OVER (PARTITION BY user_id, ad_id, event_time // 86400 ORDER BY event_time, seq) > 100
               AS blocked
    FROM ad_click_log
    WHERE event_time IS NOT NULL
)
SELECT grain, click_day, CASE WHEN grain <> 'day' THEN province END AS province,
       CASE WHEN grain = 'city' THEN city END AS city, count(*) AS click_count,
       count(*) FILTER (blocked) AS blocked_clicks, count(DISTINCT user_id) FILTER (blocked) AS blocked_users
FROM clicks, (VALUES ('city'), ('province'), ('day')) AS grains(grain)
GROUP BY ALL
