-- Raw order lines as typed records, or the reason why they are none.
WITH typed AS (
    SELECT seq, coalesce(len(field), 0) AS field_count,
           try_cast(regexp_extract(field[1], '^[+-]?[0-9]+$') AS BIGINT) AS order_id,
           field[2] AS event_type,
           field[3] AS tx_id,
           try_cast(regexp_extract(field[4], '^[+-]?[0-9]+$') AS BIGINT) AS event_time
    FROM (SELECT seq, string_split(line_text, ',') AS field FROM raw_log_lines WHERE log_name = 'order')
)
SELECT seq,
       CASE WHEN field_count < 4 THEN 'too_few_fields'
            WHEN order_id IS NULL OR event_time IS NULL THEN 'bad_number'
            ELSE 'ok' END AS status,
       if(status = 'ok', order_id, NULL) AS order_id,
       if(status = 'ok', event_type, NULL) AS event_type,
       if(status = 'ok', tx_id, NULL) AS tx_id,
       if(status = 'ok', event_time, NULL) AS event_time
FROM typed
