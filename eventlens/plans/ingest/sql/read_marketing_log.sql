-- Raw marketing lines as typed records, or the reason why they are none.
WITH typed AS (
    SELECT seq, coalesce(len(field), 0) AS field_count,
           field[1] AS user_id,
           field[2] AS behavior,
           field[3] AS channel,
           try_cast(regexp_extract(field[4], '^[+-]?[0-9]+$') AS BIGINT) AS event_time_ms
    FROM (SELECT seq, string_split(line_text, ',') AS field FROM raw_log_lines WHERE log_name = 'marketing')
)
SELECT seq,
       CASE WHEN field_count < 4 THEN 'too_few_fields'
            WHEN event_time_ms IS NULL THEN 'bad_number'
            ELSE 'ok' END AS status,
       if(status = 'ok', user_id, NULL) AS user_id,
       if(status = 'ok', behavior, NULL) AS behavior,
       if(status = 'ok', channel, NULL) AS channel,
       if(status = 'ok', event_time_ms, NULL) AS event_time_ms
FROM typed
