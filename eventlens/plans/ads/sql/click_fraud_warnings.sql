-- The 101st click of a user on one ad in a day.
SELECT user_id, ad_id, epoch_ms(event_time * 1000)::DATE AS click_day, seq, event_time,
       'Click over 100 times today.' AS msg
FROM ad_click_log
WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, ad_id, click_day ORDER BY event_time, seq) = 101
