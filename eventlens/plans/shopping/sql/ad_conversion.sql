-- Per ad, its clicks within the daily limit and the purchases credited to them.
WITH passed AS (
    SELECT *
    FROM ad_click_log
    WHERE ad_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY user_id IS NULL
         OR row_number() OVER (PARTITION BY user_id, ad_id, event_time // 86400 ORDER BY event_time, seq) <= 100
), credited AS (
    SELECT ad_id, user_id
    FROM behavior_log AS buy
    JOIN passed AS click USING (user_id)
    WHERE behavior = 'buy' AND buy.event_time - click.event_time BETWEEN 0 AND 3599
    QUALIFY row_number() OVER (PARTITION BY buy.seq ORDER BY click.event_time DESC, click.seq DESC) = 1
)
SELECT ad_id, click_count, count(user_id) AS purchases, count(DISTINCT user_id) AS buyers,
       purchases / click_count AS purchases_per_click
FROM (SELECT ad_id, count(*) AS click_count FROM passed GROUP BY ALL)
LEFT JOIN credited USING (ad_id)
GROUP BY ad_id, click_count
