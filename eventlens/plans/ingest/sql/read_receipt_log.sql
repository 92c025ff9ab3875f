-- Raw receipt lines as typed records, or the reason why they are none.
WITH typed AS (
    SELECT seq, coalesce(len(field), 0) AS field_count,
           field[1] AS tx_id,
           field[2] AS pay_channel,
           try_cast(regexp_extract(field[3], '^[+-]?[0-9]+$') AS BIGINT) AS event_time
    FROM (SELECT seq, string_split(line_text, ',') AS field FROM raw_log_lines WHERE log_name = 'receipt')
)
SELECT seq,
       CASE WHEN field_count < 3 THEN 'too_few_fields'
            WHEN event_time IS NULL THEN 'bad_number'
            ELSE 'ok' END AS status,
       if(status = 'ok', tx_id, NULL) AS tx_id,
       if(status = 'ok', pay_channel, NULL) AS pay_channel,
       if(status = 'ok', event_time, NULL) AS event_time
FROM typed
