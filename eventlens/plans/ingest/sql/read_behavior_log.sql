-- Raw behavior lines as typed records, or the reason why they are none.
WITH typed AS (
    SELECT seq, coalesce(len(field), 0) AS field_count,
           try_cast(regexp_extract(field[1], '^[+-]?[0-9]+$') AS BIGINT) AS user_id,
           try_cast(regexp_extract(field[2], '^[+-]?[0-9]+$') AS BIGINT) AS item_id,
           try_cast(regexp_extract(field[3], '^[+-]?[0-9]+$') AS INT) AS category_id,
           field[4] AS behavior,
           try_cast(regexp_extract(field[5], '^[+-]?[0-9]+$') AS BIGINT) AS event_time
    FROM (SELECT seq, string_split(line_text, ',') AS field FROM raw_log_lines WHERE log_name = 'behavior')
)
SELECT seq,
       CASE WHEN field_count < 5 THEN 'too_few_fields'
            WHEN user_id IS NULL OR item_id IS NULL OR category_id IS NULL OR event_time IS NULL THEN 'bad_number'
            ELSE 'ok' END AS status,
       if(status = 'ok', user_id, NULL) AS user_id,
       if(status = 'ok', item_id, NULL) AS item_id,
       if(status = 'ok', category_id, NULL) AS category_id,
       if(status = 'ok', behavior, NULL) AS behavior,
       if(status = 'ok', event_time, NULL) AS event_time
FROM typed
