-- Four-hour windows in which so many late receipts have a chance of at most one in a thousand for their channel.
WITH pays AS (
    SELECT tx_id, min(event_time) AS pay_time FROM order_log WHERE tx_id <> '' AND event_time IS NOT NULL GROUP BY ALL
), receipts AS (
    SELECT DISTINCT ON (tx_id) * FROM receipt_log WHERE event_time IS NOT NULL ORDER BY event_time, seq
), transactions AS (
    SELECT pay_channel, pay_time, event_time - pay_time > 5 AS is_late,
           count(*) FILTER (is_late) OVER channel / count(*) OVER channel AS usual_share
    FROM pays JOIN receipts USING (tx_id)
    WINDOW channel AS (PARTITION BY pay_channel)
), counts AS (
    SELECT pay_channel, (pay_time // 3600 + step) * 3600 AS window_end, count(*) AS transaction_count,
           count(*) FILTER (is_late) AS late_receipts, usual_share, avg(is_late::INT) AS late_share
    FROM transactions, range(1, 5) AS steps(step)
    GROUP BY ALL
)
SELECT * EXCLUDE (late_share)
FROM counts
WHERE late_share > usual_share
  AND late_share * ln(greatest(late_share, 1e-300) / greatest(usual_share, 1e-300))
      + (1 - late_share) * ln(greatest(1 - late_share, 1e-300) / greatest(1 - usual_share, 1e-300))
      >= ln(1000) / transaction_count
