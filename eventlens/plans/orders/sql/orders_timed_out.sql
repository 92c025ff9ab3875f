-- Creates without a pay within 15 minutes.
SELECT seq AS create_seq, order_id, event_time AS create_time, NULL::BIGINT AS pay_time,
       'time out ' || (event_time + 900) * 1000 AS result_msg
FROM order_log AS created
WHERE event_type = 'create' AND order_id IS NOT NULL AND event_time IS NOT NULL
  AND NOT EXISTS (
      SELECT 1
      FROM order_log AS paid
      WHERE paid.order_id = created.order_id AND paid.event_type = 'pay'
        AND paid.event_time - created.event_time BETWEEN 0 AND 899
  )
