-- Timeouts when rows three seconds behind the arrival clock are dropped.
WITH judged AS (
    SELECT *, coalesce(
        max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - event_time >= 3, false
    ) AS dropped
    FROM order_log
)
SELECT created.seq AS create_seq, created.order_id, created.event_time + 900 AS deadline,
       count(paid.seq) > 0 AS false_alarm
FROM judged AS created
LEFT JOIN (SELECT * FROM judged WHERE event_type = 'pay') AS paid
    ON paid.order_id = created.order_id
   AND paid.event_time >= created.event_time AND paid.event_time < created.event_time + 900
WHERE created.event_type = 'create' AND created.order_id IS NOT NULL AND created.event_time IS NOT NULL
  AND NOT created.dropped
GROUP BY created.seq, created.order_id, created.event_time
HAVING count(*) FILTER (NOT paid.dropped) = 0
