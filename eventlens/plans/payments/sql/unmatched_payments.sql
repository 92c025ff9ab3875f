-- Payments without a receipt in time, with their closest receipt.
SELECT pay.seq AS pay_seq, order_id, tx_id, pay.event_time AS pay_time, receipt.seq AS nearest_receipt_seq,
       receipt.event_time - pay.event_time AS gap_seconds,
       CASE WHEN gap_seconds IS NULL THEN 'no_receipt' WHEN gap_seconds < 0 THEN 'receipt_early'
            ELSE 'receipt_late' END AS reason
FROM (SELECT * FROM order_log WHERE tx_id <> '' AND event_time IS NOT NULL) AS pay
LEFT JOIN (SELECT * FROM receipt_log WHERE event_time IS NOT NULL) AS receipt USING (tx_id)
QUALIFY count(*) FILTER (gap_seconds BETWEEN -3 AND 5) OVER (PARTITION BY pay.seq) = 0
    AND row_number() OVER (PARTITION BY pay.seq ORDER BY abs(gap_seconds), receipt.seq) = 1
