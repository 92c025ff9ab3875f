-- The 102nd click of a user in a day, on any ad.
SELECT user_id, epoch_ms(event_time * 1000)::DATE AS click_day, seq, ad_id, event_time,
       'Click over 100 times today.' AS msg
FROM ad_click_log
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, click_day ORDER BY event_time, seq) = 102
