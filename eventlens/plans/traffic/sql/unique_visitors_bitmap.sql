-- Distinct bitmap offsets among each hour's viewers.
WITH codes AS (
    SELECT event_time, [ascii(letter)::BIGINT FOR letter IN string_split(user_id::VARCHAR, '')] AS letters
    FROM behavior_log
    WHERE behavior = 'pv' AND user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT (event_time // 3600 + 1) * 3600000 AS window_end_ms,
       count(DISTINCT list_reduce(letters, lambda so_far, code: (so_far * 61 + code) % 1073741824)) AS visitors
FROM codes
GROUP BY ALL
