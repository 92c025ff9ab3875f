-- Order and transaction pairs in which either has another partner.
WITH pairs AS (
    SELECT order_id, tx_id, count(*) AS pay_rows, min(event_time) AS first_pay_time
    FROM order_log
    WHERE event_type = 'pay' AND order_id IS NOT NULL AND tx_id <> ''
    GROUP BY ALL
)
SELECT order_id, tx_id, count(*) OVER (PARTITION BY order_id) AS order_tx_count,
       count(*) OVER (PARTITION BY tx_id) AS tx_order_count, pay_rows, first_pay_time
FROM pairs
QUALIFY order_tx_count > 1 OR tx_order_count > 1
