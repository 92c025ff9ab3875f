-- Exact visitors against distinct offsets, per hour and bitmap size.
WITH offsets AS (
    SELECT (event_time // 3600 + 1) * 3600000 AS window_end_ms, size_log2, user_id,
           list_reduce([ascii(letter)::BIGINT FOR letter IN string_split(user_id::VARCHAR, '')],
                       lambda so_far, code: (so_far * 61 + code) % (1::BIGINT << size_log2)) AS place
    FROM behavior_log, (VALUES (10), (15), (20), (25), (30)) AS sizes(size_log2)
    WHERE behavior = 'pv' AND user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT window_end_ms, size_log2, count(DISTINCT user_id) AS visitors, count(DISTINCT place) AS bitmap_visitors,
       visitors - bitmap_visitors AS undercount
FROM offsets
GROUP BY window_end_ms, size_log2
