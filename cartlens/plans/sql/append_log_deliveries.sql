WITH stored AS (
    SELECT if(time_stamp IN (SELECT time_stamp FROM dated_log), time_stamp, 'unknown') AS day_key,
           false AS added
    FROM user_log
    UNION ALL
    SELECT coalesce(time_stamp, 'unknown'), true FROM typed_log_lines
)
SELECT day_key, count(*) FILTER (NOT added) AS old_rows, count(*) FILTER (added) AS added_rows,
       count(*) AS total_rows
FROM stored
GROUP BY day_key
