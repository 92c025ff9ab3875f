-- After each view, the distinct bitmap offsets that have arrived for its hour.
WITH offsets AS (
    SELECT seq, (event_time // 3600 + 1) * 3600000 AS window_end_ms,
           list_reduce([ascii(letter)::BIGINT FOR letter IN string_split(user_id::VARCHAR, '')],
                       lambda so_far, code: (so_far * 61 + code) % 1073741824) AS place
    FROM behavior_log
    WHERE behavior = 'pv' AND user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT seq, window_end_ms, count(DISTINCT place) OVER (PARTITION BY window_end_ms ORDER BY seq) AS visitors_so_far
FROM offsets
