-- Successes that end a run with three or more failures in its last minute.
WITH runs AS (
    SELECT *, count(*) FILTER (event_type IS DISTINCT FROM 'fail') OVER (
        PARTITION BY user_id ORDER BY event_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS run
    FROM login_log
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT success.seq, user_id, success.ip, success.event_time AS success_time, count(*) AS failures,
       min(failure.event_time) AS first_fail_time
FROM runs AS success
JOIN runs AS failure USING (user_id, run)
WHERE success.event_type = 'success' AND failure.event_type = 'fail' AND success.event_time - failure.event_time <= 60
GROUP BY ALL
HAVING failures >= 3
