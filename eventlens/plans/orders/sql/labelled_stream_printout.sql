-- The printed line for every create.
WITH creates AS (
    SELECT order_id, event_time, EXISTS (
        FROM order_log AS paid
        WHERE paid.order_id = created.order_id AND paid.event_type = 'pay'
          AND paid.event_time - created.event_time BETWEEN 0 AND 899
    ) AS is_paid
    FROM order_log AS created
    WHERE event_type = 'create' AND order_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT if(is_paid, 'payed', 'time out ') AS label,
       label || '> OrderResult(' || order_id || ',' || if(is_paid, 'payed success', label || (event_time + 900) * 1000)
             || ')' AS line
FROM creates
