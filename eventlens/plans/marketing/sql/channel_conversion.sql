-- Buyers and uninstallers by the channel of each user's first event.
WITH users AS (
    SELECT first(channel ORDER BY event_time_ms, seq) AS channel,
           bool_or(behavior = 'PURCHASE') AS bought, bool_or(behavior = 'UNINSTALL') AS uninstalled
    FROM marketing_log
    WHERE event_time_ms IS NOT NULL AND user_id <> ''
    GROUP BY user_id
)
SELECT channel, count(*) AS user_count, count(*) FILTER (bought) AS buyers,
       count(*) FILTER (uninstalled) AS uninstallers,
       buyers / user_count AS purchase_rate, uninstallers / user_count AS uninstall_rate
FROM users
GROUP BY channel
