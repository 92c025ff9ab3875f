-- How far the rows of each log lag behind the newest time that arrived before them.
WITH arrivals AS (
    SELECT 'behavior_log' AS log_name, seq, event_time * 1000 AS time_ms FROM behavior_log
    UNION ALL SELECT 'marketing_log', seq, event_time_ms FROM marketing_log
    UNION ALL SELECT 'ad_click_log', seq, event_time * 1000 FROM ad_click_log
    UNION ALL SELECT 'login_log', seq, event_time * 1000 FROM login_log
    UNION ALL SELECT 'order_log', seq, event_time * 1000 FROM order_log
    UNION ALL SELECT 'receipt_log', seq, event_time * 1000 FROM receipt_log
), lags AS (
    SELECT *, max(time_ms) OVER (
        PARTITION BY log_name ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
    ) - time_ms AS lag_ms
    FROM arrivals
), logs(log_name) AS (
    VALUES ('behavior_log'), ('marketing_log'), ('ad_click_log'), ('login_log'), ('order_log'), ('receipt_log')
)
SELECT log_name, count(seq) AS row_count, count(seq) - count(time_ms) AS untimed_rows,
       count(*) FILTER (lag_ms > 0) AS out_of_order_rows, count(*) FILTER (lag_ms >= 3000) AS late_3s_rows,
       count(*) FILTER (lag_ms >= 60000) AS late_60s_rows, greatest(max(lag_ms), 0) AS max_lag_ms
FROM logs
LEFT JOIN lags USING (log_name)
GROUP BY ALL
