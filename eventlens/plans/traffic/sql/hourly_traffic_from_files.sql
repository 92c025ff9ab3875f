-- Views, visitors and the top item per hour, from the valid raw activity lines.
WITH fields AS (
    SELECT string_split(line_text, ',') AS field
    FROM raw_log_lines
    WHERE log_name = 'behavior'
      AND regexp_full_match(line_text, '(?s)[+-]?[0-9]+,[+-]?[0-9]+,[+-]?[0-9]+,pv,[+-]?[0-9]+(,.*)?')
), page_views AS (
    SELECT try_cast(field[1] AS BIGINT) AS user_id, try_cast(field[2] AS BIGINT) AS item_id,
           try_cast(field[5] AS BIGINT) // 3600 AS hour_number
    FROM fields
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND try_cast(field[3] AS INT) IS NOT NULL
      AND try_cast(field[5] AS BIGINT) BETWEEN 0 AND 253402300799
), top_items AS (
    SELECT hour_number, item_id AS top_item_id, count(*) AS top_item_views
    FROM page_views
    GROUP BY hour_number, item_id
    QUALIFY row_number() OVER (PARTITION BY hour_number ORDER BY count(*) DESC, item_id) = 1
)
SELECT (hour_number + 1) * 3600000 AS window_end_ms, count(*) AS views, count(DISTINCT user_id) AS visitors,
       top_item_id, top_item_views
FROM page_views
JOIN top_items USING (hour_number)
GROUP BY ALL
