-- The notices about each order: one, or a timeout followed by a late payment.
WITH times AS (
    SELECT order_id, min(event_time) FILTER (event_type = 'create') AS created,
           min(event_time) FILTER (event_type = 'pay') AS paid
    FROM order_log
    WHERE order_id IS NOT NULL AND event_time IS NOT NULL AND event_type IN ('create', 'pay')
    GROUP BY ALL
)
SELECT order_id, 1 AS revision, 'pay_without_create' AS status, paid AS notice_time
FROM times WHERE created IS NULL OR paid < created
UNION ALL
SELECT order_id, 1, 'paid', paid FROM times WHERE paid - created BETWEEN 0 AND 899
UNION ALL
SELECT order_id, 1, 'timed_out', created + 900 FROM times WHERE paid IS NULL OR paid - created >= 900
UNION ALL
SELECT order_id, 2, 'paid_late', paid FROM times WHERE paid - created >= 900
