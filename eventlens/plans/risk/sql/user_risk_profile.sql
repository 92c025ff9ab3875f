-- Shopping, clicking and login counts per user.
WITH shopping AS (
    SELECT user_id, count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS buys
    FROM behavior_log
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
), daily_clicks AS (
    SELECT user_id, ad_id, event_time // 86400, count(*) AS clicks
    FROM ad_click_log
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
), clicking AS (
    SELECT user_id, sum(clicks)::BIGINT AS click_count,
           sum(clicks - 100) FILTER (ad_id IS NOT NULL AND clicks > 100)::BIGINT AS blocked_clicks
    FROM daily_clicks
    GROUP BY ALL
), attempts AS (
    SELECT user_id, event_type = 'fail' AS failed,
           lag(event_type) OVER history = 'fail' AND event_time - lag(event_time) OVER history < 2 AS follows_failure
    FROM login_log
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY event_time, seq)
), logins AS (
    SELECT user_id, count(*) FILTER (failed) AS login_failures,
           count(*) FILTER (failed AND follows_failure) AS failure_pairs
    FROM attempts
    GROUP BY ALL
)
SELECT user_id, coalesce(views, 0) AS views, coalesce(buys, 0) AS buys, coalesce(click_count, 0) AS click_count,
       coalesce(blocked_clicks, 0) AS blocked_clicks, coalesce(login_failures, 0) AS login_failures,
       coalesce(failure_pairs, 0) AS failure_pairs
FROM shopping
FULL JOIN clicking USING (user_id)
FULL JOIN logins USING (user_id)
