-- Two failures of a user in a row, less than two seconds apart.
SELECT seq AS first_seq, user_id, event_time AS first_fail_time, lead(event_time) OVER history AS last_fail_time,
       'login fail' AS warning_msg
FROM login_log
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
WINDOW history AS (PARTITION BY user_id ORDER BY event_time, seq)
QUALIFY event_type = 'fail' AND lead(event_type) OVER history = 'fail' AND last_fail_time - first_fail_time < 2
