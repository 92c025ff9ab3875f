-- Returning users by the day of their first view and the days since.
WITH visits AS (
    SELECT user_id, event_time // 86400 AS day_number, min(event_time // 86400) OVER (PARTITION BY user_id) AS cohort
    FROM behavior_log
    WHERE behavior = 'pv' AND user_id IS NOT NULL AND event_time IS NOT NULL
), sizes AS (
    SELECT cohort, count(DISTINCT user_id) AS cohort_size FROM visits GROUP BY ALL
)
SELECT DATE '1970-01-01' + cohort::INT AS cohort_day, (day_number - cohort)::INT AS day_offset,
       count(DISTINCT user_id) AS visitors, cohort_size, visitors / cohort_size AS retention
FROM visits
JOIN sizes USING (cohort)
GROUP BY cohort, day_number, cohort_size
