-- Rows of both sides per day and channel, by whether they have a counterpart and whether it is in time.
WITH sides AS (
    SELECT 'payment' AS side, seq, tx_id, NULL AS pay_channel, event_time
    FROM order_log WHERE tx_id <> '' AND event_time IS NOT NULL
    UNION ALL
    SELECT 'receipt', seq, tx_id, pay_channel, event_time FROM receipt_log WHERE event_time IS NOT NULL
), judged AS (
    SELECT own.side, own.seq, own.pay_channel, own.event_time, count(other.seq) AS counterparts,
           count(*) FILTER (
               (other.event_time - own.event_time) * if(own.side = 'payment', 1, -1) BETWEEN -3 AND 5
           ) AS timely
    FROM sides AS own
    LEFT JOIN sides AS other ON other.tx_id = own.tx_id AND other.side <> own.side
    GROUP BY ALL
)
SELECT epoch_ms(event_time * 1000)::DATE AS event_day, side, pay_channel, count(*) AS row_count,
       count(*) FILTER (timely > 0) AS in_time, count(*) FILTER (timely = 0 AND counterparts > 0) AS out_of_time,
       count(*) FILTER (counterparts = 0) AS no_counterpart
FROM judged
GROUP BY ALL
