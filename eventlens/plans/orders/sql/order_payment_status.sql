-- Each order's status from its first create and first pay.
WITH times AS (
    SELECT order_id, min(event_time) FILTER (event_type = 'create') AS create_time,
           min(event_time) FILTER (event_type = 'pay') AS pay_time
    FROM order_log
    WHERE order_id IS NOT NULL AND event_time IS NOT NULL AND event_type IN ('create', 'pay')
    GROUP BY ALL
)
SELECT *,
       CASE WHEN pay_time IS NULL THEN 'timed_out'
            WHEN create_time IS NULL OR pay_time < create_time THEN 'pay_without_create'
            WHEN pay_time < create_time + 900 THEN 'paid'
            ELSE 'paid_late' END AS status,
       CASE status WHEN 'timed_out' THEN 'order time out'
                   WHEN 'pay_without_create' THEN 'payed but not found create log'
                   WHEN 'paid' THEN 'order pay success'
                   ELSE 'payed but already timeout' END AS result_msg
FROM times
