-- Raw ad click lines as typed records, or the reason why they are none.
WITH typed AS (
    SELECT seq, coalesce(len(field), 0) AS field_count,
           try_cast(regexp_extract(field[1], '^[+-]?[0-9]+$') AS BIGINT) AS user_id,
           try_cast(regexp_extract(field[2], '^[+-]?[0-9]+$') AS BIGINT) AS ad_id,
           field[3] AS province,
           field[4] AS city,
           try_cast(regexp_extract(field[5], '^[+-]?[0-9]+$') AS BIGINT) AS event_time
    FROM (SELECT seq, string_split(line_text, ',') AS field FROM raw_log_lines WHERE log_name = 'ad_click')
)
SELECT seq,
       CASE WHEN field_count < 5 THEN 'too_few_fields'
            WHEN user_id IS NULL OR ad_id IS NULL OR event_time IS NULL THEN 'bad_number'
            ELSE 'ok' END AS status,
       if(status = 'ok', user_id, NULL) AS user_id,
       if(status = 'ok', ad_id, NULL) AS ad_id,
       if(status = 'ok', province, NULL) AS province,
       if(status = 'ok', city, NULL) AS city,
       if(status = 'ok', event_time, NULL) AS event_time
FROM typed
