-- One row per user who clicked one ad more than 100 times in a day.
WITH offences AS (
    SELECT user_id, ad_id, epoch_ms(event_time * 1000)::DATE AS click_day, count(*) AS clicks
    FROM ad_click_log
    WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
    HAVING clicks > 100
)
SELECT user_id, min(click_day) AS first_day, max(click_day) AS last_day, count(DISTINCT click_day) AS offence_days,
       count(DISTINCT ad_id) AS offence_ads, sum(clicks - 100)::BIGINT AS excess_clicks
FROM offences
GROUP BY ALL
