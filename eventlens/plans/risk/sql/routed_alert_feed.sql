-- All click, order and payment alerts by route.
WITH pays AS (
    SELECT * FROM order_log WHERE tx_id <> '' AND event_time IS NOT NULL
), matches AS (
    SELECT pays.seq AS pay_seq, receipt.seq AS receipt_seq
    FROM pays JOIN receipt_log AS receipt USING (tx_id)
    WHERE receipt.event_time - pays.event_time BETWEEN -3 AND 5
)
SELECT 'blacklist' AS route, seq AS source_seq, user_id::VARCHAR AS subject, event_time AS alert_time
FROM ad_click_log
WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, ad_id, event_time // 86400 ORDER BY event_time, seq) = 101
UNION ALL
SELECT 'orderTimeOut', seq, order_id::VARCHAR, event_time + 900
FROM order_log AS created
WHERE event_type = 'create' AND order_id IS NOT NULL AND event_time IS NOT NULL
  AND NOT EXISTS (
      SELECT 1
      FROM order_log AS paid
      WHERE paid.order_id = created.order_id AND paid.event_type = 'pay'
        AND paid.event_time - created.event_time BETWEEN 0 AND 899
  )
UNION ALL
SELECT 'unmatchedPays', seq, tx_id, event_time + 5 FROM pays WHERE seq NOT IN (SELECT pay_seq FROM matches)
UNION ALL
SELECT 'unmatchedReceipt', seq, tx_id, event_time + 3
FROM receipt_log
WHERE event_time IS NOT NULL AND seq NOT IN (SELECT receipt_seq FROM matches)
