-- Events per type in hour-long windows that start every seven minutes.
WITH placed AS (
    SELECT event_type, epoch_us(ts) AS micros, (epoch_us(ts) // 420000000 - step) * 420 AS window_start
    FROM events, range(9) AS steps(step)
)
SELECT window_start, window_start + 3600 AS window_end, event_type, count(*) AS event_count
FROM placed
WHERE micros < (window_start + 3600) * 1000000
GROUP BY ALL
