-- Hourly activity per channel and its share of the hour.
WITH counts AS (
    SELECT (event_time_ms // 3600000 + 1) * 3600000 AS window_end_ms, channel, count(*) AS event_count,
           count(*) FILTER (behavior = 'BROWSE') AS browse_count,
           count(*) FILTER (behavior = 'CLICK') AS click_count,
           count(*) FILTER (behavior = 'PURCHASE') AS purchase_count
    FROM marketing_log
    WHERE event_time_ms IS NOT NULL AND behavior IS DISTINCT FROM 'UNINSTALL'
    GROUP BY ALL
)
SELECT *, event_count / sum(event_count) OVER (PARTITION BY window_end_ms) AS activity_share
FROM counts
