-- Activity per channel and behaviour in the hour before every fifth second.
WITH counts AS (
    SELECT (event_time_ms // 5000 + step) * 5000 AS end_ms, channel, behavior, count(*) AS event_count
    FROM marketing_log, range(1, 721) AS steps(step)
    WHERE event_time_ms IS NOT NULL AND behavior IS DISTINCT FROM 'UNINSTALL'
    GROUP BY ALL
)
SELECT strftime(epoch_ms(end_ms - 3600000), '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(epoch_ms(end_ms), '%Y-%m-%d %H:%M:%S') AS window_end, channel, behavior, event_count
FROM counts
