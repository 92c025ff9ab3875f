-- Each order's first create, first pay and first receipt in time.
WITH times AS (
    SELECT order_id, min(event_time) FILTER (event_type = 'create') AS create_time,
           min(event_time) FILTER (event_type = 'pay') AS pay_time,
           first(tx_id ORDER BY event_time, seq) FILTER (event_type = 'pay') AS tx_id
    FROM order_log
    WHERE order_id IS NOT NULL AND event_time IS NOT NULL AND event_type IN ('create', 'pay')
    GROUP BY ALL
)
SELECT times.*, receipt.event_time AS receipt_time, pay_channel,
       CASE WHEN pay_time IS NULL THEN 'timed_out'
            WHEN create_time IS NULL OR pay_time < create_time THEN 'pay_without_create'
            WHEN pay_time < create_time + 900 THEN 'paid'
            ELSE 'paid_late' END AS status,
       receipt.seq IS NOT NULL AS settled
FROM times
LEFT JOIN (SELECT * FROM receipt_log WHERE tx_id <> '') AS receipt
    ON receipt.tx_id = times.tx_id AND receipt.event_time >= pay_time - 3 AND receipt.event_time <= pay_time + 5
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY receipt.event_time, receipt.seq) = 1
