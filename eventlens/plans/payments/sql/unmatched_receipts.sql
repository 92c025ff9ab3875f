-- Receipts without a payment in time, with their closest payment.
SELECT receipt.seq AS receipt_seq, tx_id, pay_channel, receipt.event_time AS receipt_time, pay.seq AS nearest_pay_seq,
       order_id, receipt.event_time - pay.event_time AS gap_seconds,
       CASE WHEN gap_seconds IS NULL THEN 'no_payment' WHEN gap_seconds < 0 THEN 'receipt_early'
            ELSE 'receipt_late' END AS reason
FROM (SELECT * FROM receipt_log WHERE event_time IS NOT NULL) AS receipt
LEFT JOIN (SELECT * FROM order_log WHERE tx_id <> '' AND event_time IS NOT NULL) AS pay USING (tx_id)
QUALIFY count(*) FILTER (gap_seconds BETWEEN -3 AND 5) OVER (PARTITION BY receipt.seq) = 0
    AND row_number() OVER (PARTITION BY receipt.seq ORDER BY abs(gap_seconds), pay.seq) = 1
