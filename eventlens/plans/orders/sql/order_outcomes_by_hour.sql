-- Outcomes and exact percentiles of time to pay, per hour of creation.
WITH times AS (
    SELECT min(event_time) FILTER (event_type = 'create') AS created,
           min(event_time) FILTER (event_type = 'pay') - created AS delay
    FROM order_log
    WHERE order_id IS NOT NULL
    GROUP BY order_id
), hours AS (
    SELECT created // 3600 * 3600 AS hour_start, count(*) AS order_count, count(*) FILTER (delay < 900) AS paid,
           count(*) FILTER (delay >= 900) AS paid_late, count(*) FILTER (delay IS NULL) AS timed_out,
           list(delay ORDER BY delay) FILTER (delay IS NOT NULL) AS delays
    FROM times
    WHERE created IS NOT NULL AND (delay IS NULL OR delay >= 0)
    GROUP BY ALL
)
SELECT * EXCLUDE (delays), delays[(len(delays) + 1) // 2] AS median_seconds,
       delays[(9 * len(delays) + 9) // 10] AS p90_seconds
FROM hours
