-- The rows that count as page views.
SELECT * FROM behavior_log WHERE behavior = 'pv' AND event_time IS NOT NULL
