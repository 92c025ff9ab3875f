-- Ranks every item afresh at a window's close and at each later second that brings it a view.
WITH clocked AS (
    SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM behavior_log
), accepted AS (
    SELECT (event_time // 300 + step) * 300 AS window_end, item_id,
           CASE WHEN clock >= window_end THEN clock - window_end ELSE -1 END AS delay
    FROM clocked, range(1, 13) AS steps(step)
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND event_time IS NOT NULL AND delay < 60
), standings AS (
    SELECT window_end, moments.delay, item_id, count(*) AS views
    FROM (SELECT DISTINCT window_end, delay FROM accepted) AS moments
    JOIN accepted USING (window_end)
    WHERE accepted.delay <= moments.delay
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_end, delay ORDER BY views DESC, item_id)::INT AS item_rank
    FROM standings
    QUALIFY item_rank <= 3
), changes AS (
    SELECT window_end, delay
    FROM (SELECT window_end, delay, list([item_id, views] ORDER BY item_rank) AS ranking FROM ranked GROUP BY ALL)
    QUALIFY ranking IS DISTINCT FROM lag(ranking) OVER (PARTITION BY window_end ORDER BY delay)
)
SELECT window_end * 1000 AS window_end_ms,
       dense_rank() OVER (PARTITION BY window_end ORDER BY delay)::INT AS revision,
       (window_end + greatest(delay, 0)) * 1000 AS published_at_ms, item_rank, item_id, views
FROM changes
JOIN ranked USING (window_end, delay)
