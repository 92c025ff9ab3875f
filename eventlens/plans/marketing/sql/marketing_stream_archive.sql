-- Each message once, with its UTC date.
SELECT DISTINCT seq, user_id, behavior, channel, event_time_ms, epoch_ms(event_time_ms)::DATE AS event_date
FROM marketing_log
