-- The rows that count as marketing activity.
SELECT * FROM marketing_log WHERE event_time_ms IS NOT NULL AND behavior IS DISTINCT FROM 'UNINSTALL'
