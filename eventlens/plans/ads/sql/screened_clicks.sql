-- The clicks within the daily limit.
SELECT *
FROM ad_click_log
WHERE event_time IS NOT NULL
QUALIFY user_id IS NULL OR ad_id IS NULL
     OR row_number() OVER (PARTITION BY user_id, ad_id, event_time // 86400 ORDER BY event_time, seq) <= 100
