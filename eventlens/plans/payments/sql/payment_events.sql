-- The order rows that count as payments.
SELECT * FROM order_log WHERE tx_id <> '' AND event_time IS NOT NULL
