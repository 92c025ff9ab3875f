-- The three most clicked ads per hour and province, within the daily limit.
WITH passed AS (
    SELECT *
    FROM ad_click_log
    WHERE ad_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY user_id IS NULL
         OR row_number() OVER (PARTITION BY user_id, ad_id, event_time // 86400 ORDER BY event_time, seq) <= 100
), counts AS (
    SELECT (event_time // 3600 + 1) * 3600 AS window_end, province, ad_id, count(*) AS click_count
    FROM passed
    GROUP BY ALL
)
SELECT window_end, province,
       row_number() OVER (PARTITION BY window_end, province ORDER BY click_count DESC, ad_id)::INT AS ad_rank,
       ad_id, click_count
FROM counts
QUALIFY ad_rank <= 3
