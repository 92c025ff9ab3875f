-- Each window's top three as text.
WITH counts AS (
    SELECT (event_time // 300 + step) * 300 * 1000 AS window_end_ms, item_id, count(*) AS views
    FROM behavior_log, range(1, 13) AS steps(step)
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY views DESC, item_id) AS place
    FROM counts
    QUALIFY place <= 3
)
SELECT window_end_ms,
       'Time: ' || strftime(epoch_ms(window_end_ms), '%Y-%m-%d %H:%M:%S') || chr(10)
           || string_agg('No' || place || ': item=' || item_id || ' views=' || views, chr(10) ORDER BY place) AS report
FROM ranked
GROUP BY window_end_ms
