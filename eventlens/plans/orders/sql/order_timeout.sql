-- Every create with its first pay within 15 minutes, or its deadline.
WITH creates AS (
    SELECT seq AS create_seq, order_id, event_time AS create_time, (
        SELECT min(paid.event_time)
        FROM order_log AS paid
        WHERE paid.order_id = created.order_id AND paid.event_type = 'pay'
          AND paid.event_time - created.event_time BETWEEN 0 AND 899
    ) AS pay_time
    FROM order_log AS created
    WHERE event_type = 'create' AND order_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT *, if(pay_time IS NULL, 'time out ' || (create_time + 900) * 1000, 'payed success') AS result_msg
FROM creates
