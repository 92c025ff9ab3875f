-- What each span and threshold would have flagged, against the latest verdicts.
WITH events AS (
    SELECT *, count(*) FILTER (event_type IS DISTINCT FROM 'fail') OVER history AS run, row_number() OVER history AS place
    FROM login_log
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY event_time, seq)
), failures AS (
    SELECT * FROM events WHERE event_type = 'fail'
), labels AS (
    SELECT seq, first(verdict ORDER BY review_time DESC, verdict DESC) AS verdict
    FROM login_reviews
    WHERE review_time IS NOT NULL AND verdict IN ('takeover', 'genuine')
    GROUP BY seq
), recent AS (
    SELECT own.seq, own.user_id, span_seconds, count(*) AS failures
    FROM failures AS own
    JOIN failures AS other USING (user_id, run), unnest([2, 10, 60, 300]) AS spans(span_seconds)
    WHERE other.place <= own.place AND own.event_time - other.event_time <= span_seconds
    GROUP BY ALL
)
SELECT span_seconds, threshold, count(*) FILTER (failures >= threshold) AS flagged_failures,
       count(DISTINCT user_id) FILTER (failures >= threshold) AS flagged_users,
       count(*) FILTER (failures >= threshold AND verdict = 'takeover') AS caught,
       count(*) FILTER (failures >= threshold AND verdict = 'genuine') AS false_alarms,
       count(*) FILTER (failures < threshold AND verdict = 'takeover') AS missed,
       caught / nullif(caught + false_alarms, 0) AS alert_precision, caught / nullif(caught + missed, 0) AS alert_recall
FROM recent LEFT JOIN labels USING (seq), unnest([2, 3, 5, 10]) AS thresholds(threshold)
GROUP BY span_seconds, threshold
