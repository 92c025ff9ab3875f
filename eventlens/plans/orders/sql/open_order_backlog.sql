-- Orders awaiting payment at each full minute.
WITH times AS (
    SELECT min(event_time) FILTER (event_type = 'create') AS created,
           min(event_time) FILTER (event_type = 'pay') AS paid
    FROM order_log
    WHERE order_id IS NOT NULL
    GROUP BY order_id
), instants AS (
    SELECT *, (created // 60 + step) * 60 AS at_time FROM times, range(17) AS steps(step)
)
SELECT at_time, count(*) AS open_orders, max(at_time - created) AS oldest_wait_seconds
FROM instants
WHERE at_time - created BETWEEN 0 AND 899 AND (paid IS NULL OR at_time < paid)
GROUP BY ALL
