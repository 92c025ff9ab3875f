-- Addresses that fail on five or more accounts in the five minutes before a full minute.
SELECT (event_time // 60 + step) * 60 AS window_end, ip, count(DISTINCT user_id) AS accounts, count(*) AS failures
FROM login_log, range(1, 6) AS steps(step)
WHERE event_type = 'fail' AND user_id IS NOT NULL AND event_time IS NOT NULL AND ip <> ''
GROUP BY ALL
HAVING accounts >= 5
