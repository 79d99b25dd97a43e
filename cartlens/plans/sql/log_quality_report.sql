WITH counts AS (
    SELECT count(*) - count(COLUMNS(*)) AS 'null_\0',
           count(time_stamp) - (SELECT count(*) FROM dated_log) AS bad_day,
           count(*) FILTER (action_type NOT IN (0, 1, 2, 3)) AS unknown_action,
           (SELECT count(user_id) FROM user_log ANTI JOIN user_info USING (user_id)) AS no_profile,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_log)) AS repeated_row
    FROM user_log
)
SELECT *, n_rows / (SELECT nullif(count(*), 0) FROM user_log) AS share
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE n_rows)
