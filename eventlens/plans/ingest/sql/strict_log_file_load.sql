-- The manifest of files. In a layout, L and I are integers of 64 and 32 bits and T is any text.
WITH layouts(log_name, layout) AS (
    VALUES ('behavior', 'LLITL'), ('marketing', 'TTTL'), ('ad_click', 'LLTTL'),
           ('login', 'LTTL'), ('order', 'LTTL'), ('receipt', 'TTL')
), fields AS (
    SELECT log_name, file_name, seq, layout[place] AS kind, string_split(line_text, ',')[place] AS field
    FROM raw_log_lines LEFT JOIN layouts USING (log_name), range(1, 6) AS places(place)
), lines AS (
    SELECT log_name, file_name, seq, NOT bool_and(coalesce(CASE kind
        WHEN '' THEN true
        WHEN 'T' THEN field IS NOT NULL
        WHEN 'L' THEN regexp_full_match(field, '[+-]?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL
        WHEN 'I' THEN regexp_full_match(field, '[+-]?[0-9]+') AND try_cast(field AS INT) IS NOT NULL
    END, false)) AS bad
    FROM fields
    GROUP BY ALL
)
SELECT log_name, file_name, count(*) AS line_count, count(*) FILTER (bad) AS bad_lines,
       min(seq) FILTER (bad) AS first_bad_seq, if(bad_lines = 0, 'loaded', 'rejected') AS status,
       if(bad_lines = 0, line_count, 0) AS loaded_rows
FROM lines
GROUP BY log_name, file_name
