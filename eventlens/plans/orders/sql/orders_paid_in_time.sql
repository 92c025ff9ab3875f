-- Creates with their first pay within 15 minutes.
SELECT created.seq AS create_seq, order_id, created.event_time AS create_time, min(paid.event_time) AS pay_time,
       'payed success' AS result_msg
FROM order_log AS created
JOIN order_log AS paid USING (order_id)
WHERE created.event_type = 'create' AND paid.event_type = 'pay'
  AND paid.event_time - created.event_time BETWEEN 0 AND 899
GROUP BY ALL
